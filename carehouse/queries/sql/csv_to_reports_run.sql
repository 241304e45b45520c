WITH added AS (SELECT tablename, cells FROM csv_outcomes WHERE outcome = 'inserted'),
all_doctors AS (
    SELECT fullname, specialty, phone, email FROM doctors
    UNION ALL SELECT cells[1], cells[2], cells[3], cells[4] FROM added WHERE tablename = 'doctors'
),
all_patients AS (
    SELECT fullname, birthdate FROM patients
    UNION ALL SELECT cells[1], try_cast(cells[2] AS DATE) FROM added WHERE tablename = 'patients'
),
all_bills AS (
    SELECT patientfullname, patientbirthdate, doctorfullname, amount, billingdate FROM billing
    UNION ALL
    SELECT cells[1], try_cast(cells[2] AS DATE), cells[3], try_cast(cells[5] AS DECIMAL(10, 2)),
        try_cast(cells[6] AS DATE)
    FROM added WHERE tablename = 'billing'
)
SELECT doctorfullname AS doctor_name, sum(amount)::DECIMAL(20, 2) AS total_billing
FROM all_bills
JOIN all_patients ON fullname = patientfullname AND birthdate = patientbirthdate
WHERE year(billingdate) = 2025 AND (amount IS NULL OR amount >= 0)
    AND birthdate <= DATE '2025-05-31'
    AND doctorfullname IN (
        SELECT fullname FROM all_doctors
        WHERE phone IS NOT NULL AND email IS NOT NULL AND (specialty IS NULL OR specialty IN
            ('Cardiology', 'Neurology', 'Orthopedics', 'Pediatrics', 'Dermatology'))
    )
GROUP BY ALL
