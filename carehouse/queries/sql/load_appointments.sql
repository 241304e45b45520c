SELECT csvid,
    cells[1] AS doctorfullname,
    cells[2] AS patientfullname,
    cells[3]::DATE AS patientbirthdate,
    cells[4]::DATE AS appointmentdate,
    cells[5] AS reason,
    cells[6] AS status
FROM csv_outcomes
WHERE tablename = 'appointments' AND outcome = 'inserted'
