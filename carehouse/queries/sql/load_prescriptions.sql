SELECT csvid,
    cells[1] AS patientfullname,
    cells[2]::DATE AS patientbirthdate,
    cells[3] AS doctorfullname,
    cells[4]::DATE AS recorddate,
    cells[5] AS medication,
    cells[6] AS dosage,
    cells[7] AS frequency,
    cells[8] AS notes
FROM csv_outcomes
WHERE tablename = 'prescriptions' AND outcome = 'inserted'
