-- Every delivered row with the first reason for which the load passes it over, or 'accepted'.
WITH facts AS (
    SELECT 'clinical_events' AS table_name, data_source, practice_id, age, event_date AS fact_date, extract_date,
        DATE '2018-01-01' AS study_start, coalesce(concept_id, 0) = 0 AS uncoded
    FROM clinical_events
    UNION ALL
    SELECT 'prescriptions', data_source, practice_id, age, issue_date, extract_date,
        DATE '2019-01-01', trim(concat(vendor_code, product_code), ' ') = ''
    FROM prescriptions
)
SELECT *,
    CASE
        WHEN data_source NOT IN (SELECT data_source FROM data_sources) THEN 'unknown_source'
        WHEN NOT EXISTS (
            SELECT 1 FROM practice_usage u WHERE u.data_source = f.data_source AND u.practice_id = f.practice_id
        ) THEN 'unlisted_practice'
        WHEN age IS NULL OR age NOT BETWEEN 0 AND 120 THEN 'bad_age'
        WHEN fact_date IS NULL THEN 'no_date'
        WHEN fact_date > extract_date THEN 'future_date'
        WHEN fact_date < study_start THEN 'before_study'
        WHEN uncoded THEN 'no_code'
        ELSE 'accepted'
    END AS outcome
FROM facts f
