SELECT patientfullname AS patient_name, count(*) AS total_appointments
FROM appointments
WHERE appointmentdate >= DATE '2025-02-28'
GROUP BY ALL
ORDER BY total_appointments DESC, patient_name NULLS LAST
LIMIT 5
