WITH first_run AS (
    SELECT billid, patientid, 1 AS load_run, specialty, amount
    FROM billing
    JOIN accepted_patients USING (patientfullname, patientbirthdate)
    JOIN previous_doctors ON doctor_name = doctorfullname
    WHERE billingdate > DATE '2024-02-28' AND billingdate <= DATE '2025-02-28'
        AND (amount IS NULL OR amount >= 0) AND patientbirthdate <= DATE '2025-02-28'
),
merged_doctors AS (
    FROM current_doctors
    UNION ALL FROM previous_doctors ANTI JOIN current_doctors USING (doctor_name)
)
FROM first_run
UNION ALL
SELECT billid, patientid, 2, specialty, amount
FROM kept_bills
JOIN accepted_patients USING (patientfullname, patientbirthdate)
JOIN merged_doctors ON doctor_name = doctorfullname
ANTI JOIN first_run USING (billid, patientid)
