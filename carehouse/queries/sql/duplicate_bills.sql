SELECT b.billid, o.billid AS original_billid, amount,
    (b.billingdate - o.billingdate)::INTEGER AS days_apart,
    coalesce(b.status = 'Paid' AND o.status = 'Paid', false) AS paid_twice
FROM billing b
JOIN (
    FROM billing QUALIFY billid = min(billid) OVER (
        PARTITION BY patientfullname, patientbirthdate, doctorfullname, appointmentdate, amount
    )
) o USING (patientfullname, patientbirthdate, doctorfullname, appointmentdate, amount)
WHERE amount > 0 AND b.billid <> o.billid
