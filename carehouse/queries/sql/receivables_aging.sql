SELECT doctorfullname AS doctor_name,
    CASE WHEN age IS NULL THEN 'undated' WHEN age < 0 THEN 'future' WHEN age <= 30 THEN '0-30'
        WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90' ELSE '91+'
    END AS age_band,
    count(*) AS bills, sum(amount)::DECIMAL(20, 2) AS open_amount, min(billingdate) AS oldest_date
FROM (SELECT *, DATE '2025-05-31' - billingdate AS age FROM billing)
WHERE status IN ('Pending', 'Overdue')
GROUP BY ALL
