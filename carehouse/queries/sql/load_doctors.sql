SELECT csvid,
    cells[1] AS fullname,
    cells[2] AS specialty,
    cells[3] AS phone,
    cells[4] AS email
FROM csv_outcomes
WHERE tablename = 'doctors' AND outcome = 'inserted'
