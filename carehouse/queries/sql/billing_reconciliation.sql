SELECT date_trunc('month', billingdate)::DATE AS billing_month,
    CASE WHEN billingdate <= DATE '2024-05-31' THEN 'too_old'
        WHEN amount < 0 THEN 'negative_amount'
        WHEN billingdate IS NULL THEN 'undated'
        WHEN registered IS NULL THEN 'no_patient'
        WHEN facts IS NULL THEN 'no_doctor'
        ELSE 'loaded'
    END AS outcome,
    count(*) AS bills,
    coalesce(sum(amount), 0)::DECIMAL(20, 2) AS source_amount,
    coalesce(sum(facts), 0)::BIGINT AS fact_rows,
    coalesce(sum(loaded), 0)::DECIMAL(20, 2) AS fact_amount
FROM billing
LEFT JOIN (SELECT billid, count(*) AS facts, sum(amount) AS loaded FROM billing_facts GROUP BY ALL)
    USING (billid)
LEFT JOIN (SELECT DISTINCT * EXCLUDE patientid, true AS registered FROM accepted_patients)
    USING (patientfullname, patientbirthdate)
GROUP BY ALL
