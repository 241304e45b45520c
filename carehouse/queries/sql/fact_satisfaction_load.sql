SELECT feedbackid, patientid, appointmentid, doctor_name, specialty, rating, comments,
    feedbackdate AS feedback_date
FROM satisfaction_facts
