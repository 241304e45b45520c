SELECT billid, doctorfullname AS doctor_name, amount,
    count(*) OVER doctor / ceil(count(*) OVER doctor / 50) AS weight
FROM billing
WINDOW doctor AS (PARTITION BY doctorfullname)
QUALIFY row_number() OVER (doctor ORDER BY sha256(billid::VARCHAR))
    <= ceil(count(*) OVER doctor / 50)
