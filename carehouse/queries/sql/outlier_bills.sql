WITH quartiles AS (
    SELECT doctorfullname,
        list(amount ORDER BY amount)[ceil(count(*) / 4)::BIGINT] AS q1,
        list(amount ORDER BY amount)[ceil(3 * count(*) / 4)::BIGINT] AS q3
    FROM billing
    WHERE amount > 0
    GROUP BY doctorfullname
)
SELECT billid, doctorfullname AS doctor_name, amount, q1, q3
FROM billing JOIN quartiles USING (doctorfullname)
WHERE amount > q3 + 3 * (q3 - q1)
