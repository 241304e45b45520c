WITH states AS (
    SELECT fullname, extractdate, [specialty, phone, email] AS details,
        lag(details) OVER (PARTITION BY fullname ORDER BY extractdate) AS earlier
    FROM kept_copies
    WHERE is_last AND NOT is_today
)
SELECT * FROM (
    SELECT fullname AS doctor_name, extractdate AS changed_on,
        unnest(['specialty', 'phone', 'email']) AS column_name,
        unnest(earlier) AS old_value,
        unnest(details) AS new_value
    FROM states
    WHERE earlier IS NOT NULL
)
WHERE old_value IS DISTINCT FROM new_value
