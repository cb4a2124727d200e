-- The events that pass the load's checks.
SELECT *
FROM clinical_events e
WHERE data_source IN (SELECT data_source FROM data_sources)
    AND EXISTS (SELECT 1 FROM practice_usage u WHERE u.data_source = e.data_source AND u.practice_id = e.practice_id)
    AND age BETWEEN 0 AND 120
    AND concept_id <> 0
    AND event_date BETWEEN DATE '2018-01-01' AND extract_date
