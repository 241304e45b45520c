WITH keyed (table_name, id, natural_key, details) AS (
    SELECT 'doctors', doctorid,
        [fullname],
        [specialty, phone, email]
    FROM doctors
    UNION ALL
    SELECT 'patients', patientid,
        [fullname, birthdate::VARCHAR],
        [gender, phone, email, address]
    FROM patients
    UNION ALL
    SELECT 'appointments', appointmentid,
        [doctorfullname, patientfullname, patientbirthdate::VARCHAR, appointmentdate::VARCHAR],
        [reason, status]
    FROM appointments
    UNION ALL
    SELECT 'medicalrecords', recordid,
        [patientfullname, patientbirthdate::VARCHAR, doctorfullname, recorddate::VARCHAR],
        [diagnosis, treatment, notes]
    FROM medicalrecords
    UNION ALL
    SELECT 'billing', billid,
        [patientfullname, patientbirthdate::VARCHAR, doctorfullname, appointmentdate::VARCHAR],
        [amount::VARCHAR, billingdate::VARCHAR, status]
    FROM billing
    UNION ALL
    SELECT 'prescriptions', prescriptionid,
        [patientfullname, patientbirthdate::VARCHAR, doctorfullname, recorddate::VARCHAR],
        [medication, dosage, frequency, notes]
    FROM prescriptions
    UNION ALL
    SELECT 'insurancedetails', insuranceid,
        [patientfullname, patientbirthdate::VARCHAR, provider, policynumber],
        [expirationdate::VARCHAR]
    FROM insurancedetails
    UNION ALL
    SELECT 'appointmentfeedback', feedbackid,
        [patientfullname, doctorfullname, appointmentdate::VARCHAR],
        [rating::VARCHAR, comments, feedbackdate::VARCHAR]
    FROM appointmentfeedback
)
SELECT table_name, min(id) AS first_id, max(id) AS last_id, count(*) AS row_count,
    count(DISTINCT details) AS variants
FROM keyed
WHERE list_count(natural_key) = len(natural_key)
GROUP BY table_name, natural_key
HAVING count(*) > 1
