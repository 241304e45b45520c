WITH cells (tablename, column_name, cell) AS (
    SELECT 'doctors', *
    FROM (SELECT COLUMNS(* EXCLUDE doctorid)::VARCHAR FROM doctors)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'patients', *
    FROM (SELECT COLUMNS(* EXCLUDE patientid)::VARCHAR FROM patients)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'appointments', *
    FROM (SELECT COLUMNS(* EXCLUDE appointmentid)::VARCHAR FROM appointments)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'medicalrecords', *
    FROM (SELECT COLUMNS(* EXCLUDE recordid)::VARCHAR FROM medicalrecords)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'billing', *
    FROM (SELECT COLUMNS(* EXCLUDE billid)::VARCHAR FROM billing)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'prescriptions', *
    FROM (SELECT COLUMNS(* EXCLUDE prescriptionid)::VARCHAR FROM prescriptions)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'insurancedetails', *
    FROM (SELECT COLUMNS(* EXCLUDE insuranceid)::VARCHAR FROM insurancedetails)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'appointmentfeedback', *
    FROM (SELECT COLUMNS(* EXCLUDE feedbackid)::VARCHAR FROM appointmentfeedback)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT l.tablename AS table_name, l.column_name,
    count(c.tablename) AS row_count,
    count(c.tablename) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    CASE WHEN kind = 'string' THEN coalesce(sum(length(cell)), 0)::BIGINT END AS char_count
FROM csv_layout l
LEFT JOIN cells c ON c.tablename = l.tablename AND c.column_name = l.column_name
GROUP BY l.tablename, l.column_name, kind
