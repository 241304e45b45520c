SELECT billid, min(appointmentid) AS appointmentid
FROM billing
LEFT JOIN warehouse_appointments
    USING (patientfullname, patientbirthdate, doctorfullname, appointmentdate)
WHERE (billingdate IS NULL OR billingdate > DATE '2024-05-31') AND (amount IS NULL OR amount >= 0)
GROUP BY billid
