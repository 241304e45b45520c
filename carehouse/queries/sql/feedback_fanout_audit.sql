SELECT feedbackid, rating, count(*) AS fact_rows, count(DISTINCT patientid) AS patient_rows,
    count(appointmentid) AS linked_rows
FROM satisfaction_facts
GROUP BY ALL
HAVING count(*) > 1
