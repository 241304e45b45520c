SELECT specialty,
    (row_number() OVER (PARTITION BY specialty ORDER BY total_billing DESC, doctor_name))::INTEGER
        AS place,
    doctor_name, total_billing,
    total_billing::DOUBLE / nullif(sum(total_billing) OVER (PARTITION BY specialty), 0)::DOUBLE
        AS share
FROM (
    SELECT specialty, doctor_name, sum(amount)::DECIMAL(20, 2) AS total_billing
    FROM billing_facts
    WHERE year(billingdate) = 2025 AND specialty IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 5
