SELECT csvid,
    cells[1] AS patientfullname,
    cells[2]::DATE AS patientbirthdate,
    cells[3] AS doctorfullname,
    cells[4]::DATE AS recorddate,
    cells[5] AS diagnosis,
    cells[6] AS treatment,
    cells[7] AS notes
FROM csv_outcomes
WHERE tablename = 'medicalrecords' AND outcome = 'inserted'
