SELECT csvid,
    cells[1] AS patientfullname,
    cells[2]::DATE AS patientbirthdate,
    cells[3] AS doctorfullname,
    cells[4]::DATE AS appointmentdate,
    cells[5]::DECIMAL(10, 2) AS amount,
    cells[6]::DATE AS billingdate,
    cells[7] AS status
FROM csv_outcomes
WHERE tablename = 'billing' AND outcome = 'inserted'
