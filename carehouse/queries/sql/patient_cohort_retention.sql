WITH visits AS (
    SELECT (patientfullname, patientbirthdate) AS patient, appointmentdate,
        date_trunc('month', min(appointmentdate) OVER (PARTITION BY patient))::DATE AS cohort_month
    FROM appointments
    WHERE status = 'Completed' AND appointmentdate IS NOT NULL
        AND patientfullname IS NOT NULL AND patientbirthdate IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, appointmentdate)::INTEGER AS months_since,
    count(DISTINCT patient) AS active_patients, cohort_size,
    active_patients / cohort_size AS retention
FROM visits
JOIN (SELECT cohort_month, count(DISTINCT patient) AS cohort_size FROM visits GROUP BY ALL)
    USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
