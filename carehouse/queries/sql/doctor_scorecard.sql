SELECT doctor_name,
    (SELECT count(*) FROM billing_facts b WHERE b.doctor_name = d.doctor_name) AS billing_facts,
    (SELECT sum(amount)::DECIMAL(20, 2) FROM billing_facts b WHERE b.doctor_name = d.doctor_name)
        AS total_billing,
    (SELECT count(*) FROM satisfaction_facts s WHERE s.doctor_name = d.doctor_name)
        AS satisfaction_facts,
    (SELECT avg(rating) FROM satisfaction_facts s WHERE s.doctor_name = d.doctor_name) AS avg_rating
FROM current_doctors d
