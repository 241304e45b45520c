SELECT delivered, tablename AS table_name,
    count(*) FILTER (outcome = 'inserted') AS rows_inserted,
    count(*) FILTER (outcome = 'inserted' AND null_key) AS null_key_rows
FROM csv_outcomes
GROUP BY ALL
