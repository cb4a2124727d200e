-- Prednisolone issues and hospital contacts at most seven days apart.
SELECT practice_id, patient_id, issue.indicator_date AS issue_date, contact.indicator_date AS hospital_date,
    contact.category AS hospital_category, (contact.indicator_date - issue.indicator_date)::INTEGER AS days_apart
FROM delivered_indicators issue JOIN delivered_indicators contact USING (practice_id, patient_id)
WHERE issue.category = 'Prednisolone' AND contact.category IN ('HospitalAdmission', 'SeenInHospitalCasualty')
    AND abs(days_apart) <= 7
