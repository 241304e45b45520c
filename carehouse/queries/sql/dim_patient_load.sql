SELECT * FROM patients WHERE fullname IS NOT NULL AND birthdate <= DATE '2025-05-31'
