SELECT csvid, tablename, filename, recordno, problem,
    CASE WHEN problem IN ('too_long', 'bad_value') THEN first_misfit END AS column_name
FROM csv_checked
WHERE problem IS NOT NULL
