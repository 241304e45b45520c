SELECT fullname AS doctor_name, appointmentdate, reason, status
FROM appointments JOIN doctors ON fullname = doctorfullname
WHERE appointmentdate >= DATE '2025-06-01'
ORDER BY appointmentdate, appointmentid
