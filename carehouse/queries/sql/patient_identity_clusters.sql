WITH RECURSIVE links AS (
    SELECT a.patientid AS one, b.patientid AS other
    FROM patients a JOIN patients b USING (birthdate)
    WHERE nullif(a.fullname, '') = b.fullname OR nullif(a.phone, '') = b.phone
        OR nullif(a.email, '') = b.email
),
reached (patientid, member) AS (
    SELECT patientid, patientid FROM patients
    UNION
    SELECT patientid, other FROM reached JOIN links ON one = member
)
SELECT patientid, min(member) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL
