SELECT insuranceid, patientid, provider, policynumber AS policy_number,
    expirationdate AS expiration_date
FROM insurancedetails JOIN accepted_patients USING (patientfullname, patientbirthdate)
