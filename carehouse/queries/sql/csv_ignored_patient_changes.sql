SELECT * FROM (
    SELECT csvid,
        unnest(['gender', 'phone', 'email', 'address']) AS column_name,
        patientid,
        unnest([gender, phone, email, address]) AS stored_value,
        unnest(cells[3:6]) AS delivered_value
    FROM csv_screened
    JOIN (FROM patients QUALIFY patientid = max(patientid) OVER (PARTITION BY fullname, birthdate))
        ON fullname = cells[1] AND birthdate::VARCHAR = cells[2]
    WHERE tablename = 'patients' AND NOT rejected
)
WHERE stored_value IS DISTINCT FROM delivered_value
