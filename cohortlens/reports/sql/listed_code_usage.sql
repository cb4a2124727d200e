-- The use of each listed clinical code.
WITH used AS (
    SELECT *, count(DISTINCT concept_id) OVER (PARTITION BY practice_id, patient_id, event_date, category) AS codes
    FROM eligible_events JOIN clinical_codes USING (concept_id)
)
SELECT category, concept_id, count(codes) AS records,
    count(DISTINCT (practice_id, patient_id)) FILTER (codes > 0) AS patients, count(DISTINCT practice_id) AS practices,
    count(DISTINCT (practice_id, patient_id, event_date)) FILTER (codes = 1) AS sole_indicators,
    max(event_date) AS last_used
FROM clinical_codes LEFT JOIN used USING (category, concept_id)
GROUP BY ALL
