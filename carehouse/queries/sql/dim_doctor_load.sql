SELECT * EXCLUDE is_today FROM doctor_versions WHERE is_today
