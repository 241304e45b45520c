SELECT min(appointmentid) AS appointmentid,
    patientfullname, patientbirthdate, doctorfullname, appointmentdate,
    (DATE '2025-05-31' - appointmentdate)::INTEGER AS days_unbilled
FROM appointments
ANTI JOIN billing USING (patientfullname, patientbirthdate, doctorfullname, appointmentdate)
WHERE status = 'Completed' AND appointmentdate <= DATE '2025-05-31'
    AND patientfullname IS NOT NULL AND patientbirthdate IS NOT NULL AND doctorfullname IS NOT NULL
GROUP BY ALL
