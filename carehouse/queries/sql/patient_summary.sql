SELECT fullname, birthdate, registrations,
    (SELECT count(*) FROM appointments
        WHERE patientfullname = fullname AND patientbirthdate = birthdate) AS appointment_count,
    (SELECT max(appointmentdate) FROM appointments
        WHERE patientfullname = fullname AND patientbirthdate = birthdate
            AND status = 'Completed') AS last_visit,
    (SELECT first(diagnosis ORDER BY recorddate DESC, recordid DESC) FROM medicalrecords
        WHERE patientfullname = fullname AND patientbirthdate = birthdate
            AND recorddate IS NOT NULL AND diagnosis IS NOT NULL) AS last_diagnosis,
    (SELECT count(DISTINCT medication) FROM prescriptions
        WHERE patientfullname = fullname AND patientbirthdate = birthdate) AS medications,
    (SELECT sum(amount)::DECIMAL(20, 2) FROM billing
        WHERE patientfullname = fullname AND patientbirthdate = birthdate) AS total_billed,
    EXISTS (FROM insurancedetails
        WHERE patientfullname = fullname AND patientbirthdate = birthdate
            AND expirationdate >= DATE '2025-05-31') AS insured
FROM (SELECT fullname, birthdate, count(*) AS registrations FROM patients GROUP BY ALL)
WHERE fullname IS NOT NULL AND birthdate IS NOT NULL
