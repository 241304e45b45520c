WITH
-- Today's doctors and the archived extracts, cleansed one copy at a time.
doctor_copies AS (
    SELECT *, DATE '2025-05-31' AS extractdate, true AS is_today FROM doctors
    UNION ALL BY NAME
    SELECT *, false AS is_today FROM doctor_extracts
),
kept_copies AS (
    SELECT *,
        doctorid = max(doctorid) OVER (PARTITION BY is_today, extractdate, fullname) AS is_last
    FROM (
        SELECT * FROM doctor_copies
        WHERE fullname IS NOT NULL AND phone IS NOT NULL AND email IS NOT NULL
            AND (specialty IS NULL OR specialty IN
                ('Cardiology', 'Neurology', 'Orthopedics', 'Pediatrics', 'Dermatology'))
        QUALIFY specialty IS NULL OR doctorid = min(doctorid)
            OVER (PARTITION BY is_today, extractdate, fullname, specialty)
    )
),
current_doctors AS (
    SELECT fullname AS doctor_name, specialty, phone, email FROM kept_copies
    WHERE is_today AND is_last
),
previous_doctors AS (
    SELECT fullname AS doctor_name, specialty, phone, email FROM kept_copies
    WHERE extractdate = DATE '2025-02-28' AND is_last
),
doctor_versions AS (
    SELECT is_today, doctorid, fullname, specialty, phone, email, extractdate AS effective_date,
        lead(extractdate) OVER (PARTITION BY is_today, fullname ORDER BY extractdate, doctorid)
            AS expiration_date,
        expiration_date IS NULL AS iscurrent
    FROM (
        SELECT * FROM kept_copies
        QUALIFY [specialty, phone, email] IS DISTINCT FROM lag([specialty, phone, email])
            OVER (PARTITION BY is_today, fullname ORDER BY extractdate, doctorid)
    )
),

-- The warehouse after a first load, with source ids in place of its keys.
accepted_patients AS (
    SELECT patientid, fullname AS patientfullname, birthdate AS patientbirthdate FROM patients
    WHERE fullname IS NOT NULL AND birthdate <= DATE '2025-05-31'
),
kept_bills AS (
    SELECT * FROM billing WHERE billingdate > DATE '2024-05-31' AND (amount IS NULL OR amount >= 0)
),
warehouse_days AS (
    SELECT appointmentdate AS day FROM appointments WHERE appointmentdate IS NOT NULL
    UNION SELECT billingdate FROM kept_bills
    UNION SELECT feedbackdate FROM appointmentfeedback WHERE feedbackdate IS NOT NULL
),
warehouse_appointments AS (
    SELECT a.*, patientid, doctor_name, specialty
    FROM appointments a
    JOIN accepted_patients USING (patientfullname, patientbirthdate)
    JOIN current_doctors ON doctor_name = doctorfullname
    WHERE appointmentdate IS NOT NULL
),
billing_facts AS (
    SELECT b.*, patientid, doctor_name, specialty
    FROM kept_bills b
    JOIN accepted_patients USING (patientfullname, patientbirthdate)
    JOIN current_doctors ON doctor_name = doctorfullname
),
satisfaction_facts AS (
    SELECT f.*, patientid, appointmentid, doctor_name, specialty
    FROM appointmentfeedback f
    JOIN accepted_patients USING (patientfullname)
    JOIN current_doctors ON doctor_name = f.doctorfullname
    LEFT JOIN appointments
        USING (patientfullname, patientbirthdate, doctorfullname, appointmentdate)
),

-- The CSV load: each data record with its fields, its problem and its outcome.
csv_layout (tablename, position, column_name, kind, max_length, in_key) AS (
    VALUES
        ('doctors', 1, 'fullname', 'string', 100, true),
        ('doctors', 2, 'specialty', 'string', 100, false),
        ('doctors', 3, 'phone', 'string', 25, false),
        ('doctors', 4, 'email', 'string', 100, false),
        ('patients', 1, 'fullname', 'string', 100, true),
        ('patients', 2, 'birthdate', 'date', NULL, true),
        ('patients', 3, 'gender', 'string', 1, false),
        ('patients', 4, 'phone', 'string', 25, false),
        ('patients', 5, 'email', 'string', 100, false),
        ('patients', 6, 'address', 'string', 255, false),
        ('appointments', 1, 'doctorfullname', 'string', 100, true),
        ('appointments', 2, 'patientfullname', 'string', 100, true),
        ('appointments', 3, 'patientbirthdate', 'date', NULL, true),
        ('appointments', 4, 'appointmentdate', 'date', NULL, true),
        ('appointments', 5, 'reason', 'string', 255, false),
        ('appointments', 6, 'status', 'string', 50, false),
        ('medicalrecords', 1, 'patientfullname', 'string', 100, true),
        ('medicalrecords', 2, 'patientbirthdate', 'date', NULL, true),
        ('medicalrecords', 3, 'doctorfullname', 'string', 100, true),
        ('medicalrecords', 4, 'recorddate', 'date', NULL, true),
        ('medicalrecords', 5, 'diagnosis', 'string', 255, false),
        ('medicalrecords', 6, 'treatment', 'string', NULL, false),
        ('medicalrecords', 7, 'notes', 'string', NULL, false),
        ('billing', 1, 'patientfullname', 'string', 100, true),
        ('billing', 2, 'patientbirthdate', 'date', NULL, true),
        ('billing', 3, 'doctorfullname', 'string', 100, true),
        ('billing', 4, 'appointmentdate', 'date', NULL, true),
        ('billing', 5, 'amount', 'decimal', NULL, false),
        ('billing', 6, 'billingdate', 'date', NULL, false),
        ('billing', 7, 'status', 'string', 50, false),
        ('prescriptions', 1, 'patientfullname', 'string', 100, true),
        ('prescriptions', 2, 'patientbirthdate', 'date', NULL, true),
        ('prescriptions', 3, 'doctorfullname', 'string', 100, true),
        ('prescriptions', 4, 'recorddate', 'date', NULL, true),
        ('prescriptions', 5, 'medication', 'string', 100, false),
        ('prescriptions', 6, 'dosage', 'string', 50, false),
        ('prescriptions', 7, 'frequency', 'string', 50, false),
        ('prescriptions', 8, 'notes', 'string', NULL, false),
        ('insurancedetails', 1, 'patientfullname', 'string', 100, true),
        ('insurancedetails', 2, 'patientbirthdate', 'date', NULL, true),
        ('insurancedetails', 3, 'provider', 'string', 100, true),
        ('insurancedetails', 4, 'policynumber', 'string', 50, true),
        ('insurancedetails', 5, 'expirationdate', 'date', NULL, false),
        ('appointmentfeedback', 1, 'patientfullname', 'string', 100, true),
        ('appointmentfeedback', 2, 'doctorfullname', 'string', 100, true),
        ('appointmentfeedback', 3, 'appointmentdate', 'date', NULL, true),
        ('appointmentfeedback', 4, 'rating', 'integer', NULL, false),
        ('appointmentfeedback', 5, 'comments', 'string', NULL, false),
        ('appointmentfeedback', 6, 'feedbackdate', 'date', NULL, false)
),
csv_split AS (
    SELECT *,
        regexp_full_match(rawtext || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') AS well_formed,
        regexp_extract_all(rawtext || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS fields
    FROM csv_records
    WHERE recordno <> 0
),
csv_cells AS (
    SELECT *,
        CASE WHEN starts_with(fields[position], '"') THEN replace(fields[position][2:-2], '""', '"')
            ELSE nullif(fields[position], '') END AS cell,
        cell IS NOT NULL AND CASE kind
            WHEN 'string' THEN length(cell) > max_length
            WHEN 'date' THEN NOT regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                OR starts_with(cell, '0000') OR try_cast(cell AS DATE) IS NULL
            WHEN 'integer' THEN NOT regexp_full_match(cell, '-?[0-9]+')
                OR try_cast(cell AS INTEGER) IS NULL
            ELSE NOT regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')
                OR try_cast(cell AS DECIMAL(10, 2)) IS NULL
        END AS misfit
    FROM csv_split JOIN csv_layout USING (tablename)
),
csv_checked AS (
    SELECT csvid, delivered, tablename, filename, recordno,
        list(cell ORDER BY position) AS cells,
        list(cell ORDER BY position) FILTER (in_key) AS natural_key,
        bool_or(in_key AND cell IS NULL) AS null_key,
        arg_min(column_name, position) FILTER (misfit) AS first_misfit,
        CASE WHEN NOT bool_and(well_formed) THEN 'quoting'
            WHEN max(len(fields)) <> count(*) THEN 'field_count'
            WHEN arg_min(kind, position) FILTER (misfit) = 'string' THEN 'too_long'
            WHEN bool_or(misfit) THEN 'bad_value'
        END AS problem
    FROM csv_cells
    GROUP BY csvid, delivered, tablename, filename, recordno
),
csv_screened AS (
    SELECT *, count(problem) OVER (PARTITION BY delivered, tablename, filename) > 0 AS rejected
    FROM csv_checked
),
stored_keys (tablename, natural_key) AS (
    SELECT 'doctors',
        [fullname]
    FROM doctors
    UNION ALL
    SELECT 'patients',
        [fullname, birthdate::VARCHAR]
    FROM patients
    UNION ALL
    SELECT 'appointments',
        [doctorfullname, patientfullname, patientbirthdate::VARCHAR, appointmentdate::VARCHAR]
    FROM appointments
    UNION ALL
    SELECT 'medicalrecords',
        [patientfullname, patientbirthdate::VARCHAR, doctorfullname, recorddate::VARCHAR]
    FROM medicalrecords
    UNION ALL
    SELECT 'billing',
        [patientfullname, patientbirthdate::VARCHAR, doctorfullname, appointmentdate::VARCHAR]
    FROM billing
    UNION ALL
    SELECT 'prescriptions',
        [patientfullname, patientbirthdate::VARCHAR, doctorfullname, recorddate::VARCHAR]
    FROM prescriptions
    UNION ALL
    SELECT 'insurancedetails',
        [patientfullname, patientbirthdate::VARCHAR, provider, policynumber]
    FROM insurancedetails
    UNION ALL
    SELECT 'appointmentfeedback',
        [patientfullname, doctorfullname, appointmentdate::VARCHAR]
    FROM appointmentfeedback
),
csv_outcomes AS (
    SELECT *,
        CASE WHEN rejected THEN 'rejected'
            WHEN null_key THEN 'inserted'
            WHEN EXISTS (
                FROM stored_keys s WHERE s.tablename = r.tablename AND s.natural_key = r.natural_key
            ) OR EXISTS (
                FROM csv_screened e
                WHERE e.tablename = r.tablename AND e.natural_key = r.natural_key
                    AND e.delivered < r.delivered AND NOT e.rejected
            ) THEN 'skipped'
            ELSE 'inserted'
        END AS outcome
    FROM csv_screened r
)
