WITH runs AS (
    SELECT extractdate AS run_day FROM doctor_extracts WHERE extractdate < DATE '2025-05-31'
    UNION SELECT DATE '2025-05-31'
),
doctors_by_run AS (
    SELECT run_day, fullname AS doctorfullname, specialty
    FROM runs JOIN kept_copies ON extractdate <= run_day
    WHERE is_last AND (is_today OR extractdate < DATE '2025-05-31')
    QUALIFY extractdate = max(extractdate) OVER (PARTITION BY run_day, fullname)
),
first_loaded AS (
    SELECT *
    FROM appointmentfeedback
    JOIN accepted_patients USING (patientfullname)
    JOIN doctors_by_run USING (doctorfullname)
    WHERE patientbirthdate <= run_day AND (feedbackdate <= run_day OR run_day = DATE '2025-05-31')
    QUALIFY run_day = min(run_day) OVER (PARTITION BY feedbackid, patientid)
),
facts AS (
    FROM first_loaded
    LEFT JOIN appointments
        USING (patientfullname, patientbirthdate, doctorfullname, appointmentdate)
)
-- Whole hundredths keep the rounding exact; DuckDB divides decimals as doubles.
SELECT specialty,
    (sign(sum(rating)) * ((200 * abs(sum(rating)) + count(rating)) // nullif(2 * count(rating), 0))
        * 0.01)::DECIMAL(12, 2) AS avg_rating
FROM facts
WHERE specialty IS NOT NULL
GROUP BY specialty
ORDER BY avg_rating DESC NULLS FIRST, specialty
