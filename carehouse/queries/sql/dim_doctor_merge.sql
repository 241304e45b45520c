SELECT doctor_name AS fullname,
    CASE WHEN p.phone IS NULL THEN 'inserted'
        WHEN c.phone IS NULL THEN 'absent'
        WHEN c.specialty IS DISTINCT FROM p.specialty OR c.phone <> p.phone OR c.email <> p.email
            THEN 'changed'
        ELSE 'unchanged'
    END AS outcome,
    if(outcome = 'absent', p.specialty, c.specialty) AS specialty,
    coalesce(c.phone, p.phone) AS phone,
    coalesce(c.email, p.email) AS email,
    if(outcome IN ('inserted', 'changed'), DATE '2025-05-31', DATE '2025-02-28') AS effective_date
FROM current_doctors c FULL JOIN previous_doctors p USING (doctor_name)
