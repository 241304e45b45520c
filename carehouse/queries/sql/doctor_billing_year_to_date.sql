WITH so_far AS (
    SELECT doctor_name, month(billingdate) AS month, amount FROM billing_facts
    WHERE billingdate BETWEEN DATE '2025-01-01' AND DATE '2025-05-31'
),
monthly AS (
    SELECT doctor_name, month::INTEGER AS billing_month,
        coalesce(sum(amount), 0)::DECIMAL(20, 2) AS month_amount
    FROM (SELECT DISTINCT doctor_name, unnest([1, 2, 3, 4, 5]) AS month FROM so_far)
    LEFT JOIN so_far USING (doctor_name, month)
    GROUP BY ALL
)
SELECT *,
    (sum(month_amount) OVER (PARTITION BY doctor_name ORDER BY billing_month))::DECIMAL(20, 2)
        AS ytd_amount
FROM monthly
