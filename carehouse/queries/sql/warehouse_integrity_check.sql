SELECT *, 0::BIGINT AS dangling_keys FROM (
    SELECT 'dim_insurance' AS table_name, 'patient_id' AS key_column, count(*) AS row_count,
        0::BIGINT AS null_keys
    FROM insurancedetails JOIN accepted_patients USING (patientfullname, patientbirthdate)
    UNION ALL
    SELECT 'dim_appointment', unnest(['patient_id', 'doctor_id', 'datetime_id']), count(*), 0
    FROM warehouse_appointments
    UNION ALL
    SELECT 'fact_billing', unnest(['patient_id', 'doctor_id', 'datetime_id', 'appointment_id']),
        count(*), unnest([0, 0, 0, count(*) - count(booked)])
    FROM billing_facts
    LEFT JOIN (
        SELECT DISTINCT * EXCLUDE (appointmentid, reason, status), 1 AS booked FROM appointments
    ) USING (patientfullname, patientbirthdate, doctorfullname, appointmentdate)
    UNION ALL
    SELECT 'fact_satisfaction',
        unnest(['patient_id', 'doctor_id', 'datetime_id', 'appointment_id']),
        count(*), unnest([0, 0, count(*) - count(feedbackdate), count(*) - count(appointmentid)])
    FROM satisfaction_facts
)
