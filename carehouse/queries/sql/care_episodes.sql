WITH visits AS (
    SELECT *, appointmentdate - lag(appointmentdate)
        OVER (PARTITION BY patientfullname, patientbirthdate ORDER BY appointmentdate) AS gap
    FROM appointments
    WHERE status = 'Completed' AND appointmentdate IS NOT NULL
        AND patientfullname IS NOT NULL AND patientbirthdate IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 30)
        OVER (PARTITION BY patientfullname, patientbirthdate ORDER BY appointmentdate) AS episode
    FROM visits
)
SELECT patientfullname, patientbirthdate,
    min(appointmentdate) AS first_date, max(appointmentdate) AS last_date,
    count(DISTINCT appointmentdate) AS visit_days, count(DISTINCT doctorfullname) AS doctor_count
FROM numbered
GROUP BY patientfullname, patientbirthdate, episode
