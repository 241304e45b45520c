WITH extended AS (
    SELECT fullname AS doctor_name, specialty
    FROM (
        SELECT * FROM doctors
        WHERE fullname IS NOT NULL AND phone IS NOT NULL AND email IS NOT NULL
            AND (specialty IS NULL OR specialty IN
                ('Cardiology', 'Neurology', 'Orthopedics', 'Pediatrics', 'Dermatology', 'Oncology'))
        QUALIFY specialty IS NULL OR doctorid = min(doctorid) OVER (PARTITION BY fullname, specialty)
    )
    QUALIFY doctorid = max(doctorid) OVER (PARTITION BY fullname)
),
billed AS (
    SELECT doctorfullname AS doctor_name, count(*) AS facts, sum(amount) AS amount
    FROM kept_bills JOIN accepted_patients USING (patientfullname, patientbirthdate)
    GROUP BY ALL
)
SELECT e.doctor_name, if(c.doctor_name IS NULL, 2, 1) AS load_run,
    if(c.doctor_name IS NULL, e.specialty, c.specialty) AS loaded_specialty,
    e.specialty AS current_specialty, coalesce(facts, 0) AS fact_rows,
    amount::DECIMAL(20, 2) AS total_amount
FROM extended e
LEFT JOIN current_doctors c ON c.doctor_name = e.doctor_name
LEFT JOIN billed b ON b.doctor_name = e.doctor_name
