SELECT appointmentid, patientid, doctor_name, specialty, appointmentdate AS appointment_date,
    reason, status
FROM warehouse_appointments
