SELECT t.tablename AS table_name,
    (SELECT count(*) FROM stored_keys s WHERE s.tablename = t.tablename) AS rows_before,
    count(*) FILTER (outcome = 'rejected') AS records_rejected,
    count(*) FILTER (outcome = 'skipped') AS records_skipped,
    count(*) FILTER (outcome = 'inserted') AS records_inserted,
    (SELECT count(*) FROM stored_keys s WHERE s.tablename = t.tablename)
        + count(*) FILTER (outcome = 'inserted') AS rows_after
FROM (SELECT DISTINCT tablename FROM csv_layout) t
LEFT JOIN csv_outcomes o ON o.tablename = t.tablename
GROUP BY t.tablename
