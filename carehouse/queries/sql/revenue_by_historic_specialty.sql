SELECT extractdate IS NOT NULL AS has_version, specialty, count(*) AS bills,
    sum(amount)::DECIMAL(20, 2) AS total_amount
FROM (
    SELECT amount, extractdate, specialty
    FROM billing
    LEFT JOIN (FROM kept_copies WHERE is_last AND NOT is_today)
        ON fullname = doctorfullname AND extractdate <= appointmentdate
    QUALIFY row_number() OVER (PARTITION BY billid ORDER BY extractdate DESC) = 1
)
GROUP BY ALL
