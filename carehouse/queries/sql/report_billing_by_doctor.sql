SELECT doctor_name, sum(amount)::DECIMAL(20, 2) AS total_billing
FROM billing_facts
WHERE year(billingdate) = 2025
GROUP BY ALL
ORDER BY total_billing DESC NULLS FIRST, doctor_name
