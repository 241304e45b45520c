SELECT billid, if(billingdate <= DATE '2025-02-28', 1, 2) AS load_run,
    row_number() OVER (ORDER BY load_run, billid) AS billing_id
FROM billing
