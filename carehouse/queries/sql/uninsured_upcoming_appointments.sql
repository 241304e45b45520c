SELECT appointmentid, patientfullname, appointmentdate, count(insuranceid) AS policies,
    max(expirationdate) AS last_expiration
FROM appointments LEFT JOIN insurancedetails USING (patientfullname, patientbirthdate)
WHERE appointmentdate >= DATE '2025-06-01' AND status IS DISTINCT FROM 'Cancelled'
GROUP BY ALL
HAVING count(*) FILTER (expirationdate >= appointmentdate) = 0
