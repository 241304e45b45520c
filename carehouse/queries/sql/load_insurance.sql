SELECT csvid,
    cells[1] AS patientfullname,
    cells[2]::DATE AS patientbirthdate,
    cells[3] AS provider,
    cells[4] AS policynumber,
    cells[5]::DATE AS expirationdate
FROM csv_outcomes
WHERE tablename = 'insurancedetails' AND outcome = 'inserted'
