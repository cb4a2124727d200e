-- What each source offers from its coded events.
SELECT data_source, practice_id, patient_id, indicator_date, category, min(age) AS age,
    min(extract_date) AS first_extract_date, count(*) AS records
FROM tagged_events
GROUP BY ALL
