SELECT insuranceid IS NOT NULL AS insured, provider, count(*) AS fact_rows,
    coalesce(sum(amount), 0)::DECIMAL(20, 2) AS total_amount,
    coalesce(sum(amount) FILTER (status = 'Overdue'), 0)::DECIMAL(20, 2) AS overdue_amount
FROM (
    SELECT amount, status, insuranceid, provider
    FROM billing_facts f
    LEFT JOIN insurancedetails i ON i.patientfullname = f.patientfullname
        AND i.patientbirthdate = f.patientbirthdate AND expirationdate >= billingdate
    QUALIFY row_number()
        OVER (PARTITION BY billid, patientid ORDER BY expirationdate, insuranceid) = 1
)
GROUP BY ALL
