SELECT
    CASE grouping(specialty, billing_year, billing_month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'specialty' ELSE 'total'
    END AS grain,
    specialty, billing_year, billing_month, count(*) AS fact_rows,
    sum(amount)::DECIMAL(20, 2) AS total_amount
FROM (
    SELECT *, year(billingdate)::INTEGER AS billing_year,
        month(billingdate)::INTEGER AS billing_month
    FROM billing_facts
)
GROUP BY ROLLUP (specialty, billing_year, billing_month)
HAVING count(*) > 0
