-- Rejected and late events per extract.
SELECT data_source, practice_id, extract_date, count(*) AS row_count,
    count(*) FILTER (outcome <> 'accepted') AS rejected,
    count(*) FILTER (outcome = 'accepted' AND extract_date - fact_date > 28) AS late,
    max(fact_date) FILTER (outcome = 'accepted') AS newest_event_date
FROM fact_outcomes
WHERE table_name = 'clinical_events'
GROUP BY ALL
