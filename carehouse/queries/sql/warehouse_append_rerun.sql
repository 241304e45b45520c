-- The second run finds every patient twice, so it adds two facts to each one of the first.
SELECT billid, 3 * count(*) AS fact_rows, 2 * count(*) AS patient_keys,
    (3 * sum(amount))::DECIMAL(20, 2) AS total_amount
FROM billing_facts
GROUP BY billid
