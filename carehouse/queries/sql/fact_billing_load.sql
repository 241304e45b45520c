SELECT billid, patientid, doctor_name, specialty, min(appointmentid) AS appointmentid, amount,
    billingdate AS billing_date, f.status
FROM billing_facts f
LEFT JOIN appointments USING (patientfullname, patientbirthdate, doctorfullname, appointmentdate)
GROUP BY ALL
