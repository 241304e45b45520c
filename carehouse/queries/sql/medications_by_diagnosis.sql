SELECT diagnosis, medication, count(DISTINCT prescriptionid) AS prescription_count,
    count(DISTINCT (patientfullname, patientbirthdate)) AS patient_count,
    prescription_count / sum(prescription_count) OVER (PARTITION BY diagnosis) AS share
FROM prescriptions
JOIN medicalrecords USING (patientfullname, patientbirthdate, doctorfullname, recorddate)
WHERE diagnosis IS NOT NULL AND medication IS NOT NULL
GROUP BY diagnosis, medication
