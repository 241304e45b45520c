WITH named_doctors AS (SELECT fullname AS doctorfullname FROM doctors),
named_patients AS (SELECT fullname AS patientfullname, birthdate AS patientbirthdate FROM patients),
broken (child_table, row_id, parent_table, whole_key) AS (
    SELECT 'appointments', appointmentid, 'doctors',
        doctorfullname
    FROM appointments ANTI JOIN named_doctors
        USING (doctorfullname)
    UNION ALL
    SELECT 'medicalrecords', recordid, 'doctors',
        doctorfullname
    FROM medicalrecords ANTI JOIN named_doctors
        USING (doctorfullname)
    UNION ALL
    SELECT 'appointments', appointmentid, 'patients',
        patientfullname || patientbirthdate
    FROM appointments ANTI JOIN named_patients
        USING (patientfullname, patientbirthdate)
    UNION ALL
    SELECT 'medicalrecords', recordid, 'patients',
        patientfullname || patientbirthdate
    FROM medicalrecords ANTI JOIN named_patients
        USING (patientfullname, patientbirthdate)
    UNION ALL
    SELECT 'billing', billid, 'patients',
        patientfullname || patientbirthdate
    FROM billing ANTI JOIN named_patients
        USING (patientfullname, patientbirthdate)
    UNION ALL
    SELECT 'insurancedetails', insuranceid, 'patients',
        patientfullname || patientbirthdate
    FROM insurancedetails ANTI JOIN named_patients
        USING (patientfullname, patientbirthdate)
    UNION ALL
    SELECT 'billing', billid, 'appointments',
        patientfullname || patientbirthdate || doctorfullname || appointmentdate
    FROM billing ANTI JOIN appointments
        USING (patientfullname, patientbirthdate, doctorfullname, appointmentdate)
    UNION ALL
    SELECT 'appointmentfeedback', feedbackid, 'appointments',
        patientfullname || doctorfullname || appointmentdate
    FROM appointmentfeedback ANTI JOIN appointments
        USING (patientfullname, doctorfullname, appointmentdate)
    UNION ALL
    SELECT 'prescriptions', prescriptionid, 'medicalrecords',
        patientfullname || patientbirthdate || doctorfullname || recorddate
    FROM prescriptions ANTI JOIN medicalrecords
        USING (patientfullname, patientbirthdate, doctorfullname, recorddate)
)
SELECT child_table, row_id, parent_table, if(whole_key IS NULL, 'null_key', 'no_parent') AS problem
FROM broken
