-- Distinct patient-days and patients per week, practice and clinical category.
SELECT yearweek(indicator_date)::INTEGER AS year_week, practice_id, category,
    count(DISTINCT (patient_id, indicator_date)) AS indicators, count(DISTINCT patient_id) AS patients
FROM tagged_events
GROUP BY ALL
