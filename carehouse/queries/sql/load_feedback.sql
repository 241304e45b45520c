SELECT csvid,
    cells[1] AS patientfullname,
    cells[2] AS doctorfullname,
    cells[3]::DATE AS appointmentdate,
    cells[4]::INTEGER AS rating,
    cells[5] AS comments,
    cells[6]::DATE AS feedbackdate
FROM csv_outcomes
WHERE tablename = 'appointmentfeedback' AND outcome = 'inserted'
