SELECT 'doctors' AS table_name, doctorid AS row_id,
    CASE
        WHEN specialty NOT IN
            ('Cardiology', 'Neurology', 'Orthopedics', 'Pediatrics', 'Dermatology')
            THEN 'specialty_not_allowed'
        WHEN fullname IS NULL OR phone IS NULL OR email IS NULL THEN 'missing_value'
        ELSE 'duplicate'
    END AS reason
FROM doctors
WHERE doctorid NOT IN (SELECT doctorid FROM kept_copies WHERE is_today)
UNION ALL
SELECT 'patients', patientid,
    if(fullname IS NULL OR birthdate IS NULL, 'missing_value', 'future_birthdate')
FROM patients ANTI JOIN accepted_patients USING (patientid)
UNION ALL
SELECT 'billing', billid, if(billingdate <= DATE '2024-05-31', 'too_old', 'negative_amount')
FROM billing
WHERE billingdate <= DATE '2024-05-31' OR amount < 0
