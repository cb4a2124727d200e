-- What each source offers from its prescriptions, by route.
SELECT data_source, route, practice_id, patient_id, indicator_date, category, min(age) AS age,
    min(extract_date) AS first_extract_date, count(*) AS records
FROM tagged_prescriptions
GROUP BY ALL
