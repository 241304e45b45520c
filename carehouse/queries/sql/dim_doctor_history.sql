SELECT * EXCLUDE is_today FROM doctor_versions WHERE NOT is_today
