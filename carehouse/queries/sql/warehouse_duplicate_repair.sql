SELECT DISTINCT billid, patientfullname AS patient_name, patientbirthdate AS birthdate, doctor_name,
    if(appointmentid IS NULL, NULL, appointmentdate) AS appointment_date, amount
FROM billing_facts
LEFT JOIN appointments USING (patientfullname, patientbirthdate, doctorfullname, appointmentdate)
