SELECT date_trunc('month', billingdate)::DATE AS billing_month, count(*) AS fact_rows,
    count(DISTINCT patientid) AS patient_rows, count(DISTINCT doctor_name) AS doctor_names,
    sum(amount)::DECIMAL(20, 2) AS total_amount
FROM billing_facts
GROUP BY ALL
