SELECT 'dim_doctor' AS table_name, count(*) AS row_count FROM doctor_versions WHERE is_today
UNION ALL SELECT 'dim_specialty', count(DISTINCT specialty) FROM kept_copies WHERE is_today
UNION ALL SELECT 'dim_patient', count(*) FROM accepted_patients
UNION ALL SELECT 'dim_insurance', count(*)
    FROM insurancedetails JOIN accepted_patients USING (patientfullname, patientbirthdate)
UNION ALL SELECT 'dim_datetime', count(*) FROM warehouse_days
UNION ALL SELECT 'dim_appointment', count(*) FROM warehouse_appointments
UNION ALL SELECT 'fact_billing', count(*) FROM billing_facts
UNION ALL SELECT 'fact_satisfaction', count(*) FROM satisfaction_facts
