SELECT delivered, tablename, filename, count(*) OVER file AS invalid_records, recordno, problem,
    CASE WHEN problem IN ('too_long', 'bad_value') THEN first_misfit END AS column_name
FROM csv_checked
WHERE problem IS NOT NULL
WINDOW file AS (PARTITION BY delivered, tablename, filename)
QUALIFY row_number() OVER (file ORDER BY recordno, problem) = 1
