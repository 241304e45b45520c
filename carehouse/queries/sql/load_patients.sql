SELECT csvid,
    cells[1] AS fullname,
    cells[2]::DATE AS birthdate,
    cells[3] AS gender,
    cells[4] AS phone,
    cells[5] AS email,
    cells[6] AS address
FROM csv_outcomes
WHERE tablename = 'patients' AND outcome = 'inserted'
