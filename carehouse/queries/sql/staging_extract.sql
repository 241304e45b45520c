SELECT billid, patientfullname AS patient_fullname, patientbirthdate AS patient_birthdate,
    doctorfullname AS doctor_fullname, appointmentdate AS appointment_date, amount,
    billingdate AS billing_date, status, NULL::BIGINT AS appointment_id,
    TIMESTAMP '2025-05-31 12:00:00' AS last_modified
FROM billing
