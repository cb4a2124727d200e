-- Each indicator with the day on which it was first delivered.
SELECT practice_id, patient_id, indicator_date, category, min(first_extract_date) AS delivered_on
FROM all_candidates
GROUP BY ALL
