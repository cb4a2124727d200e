-- Codes in the feeds that are malformed or have no term.
WITH coded AS (
    SELECT 'clinical_events' AS table_name, concept_id::VARCHAR AS code, concept_id, practice_id, extract_date
    FROM clinical_events
    WHERE concept_id <> 0
    UNION ALL
    SELECT 'prescriptions', trim(product_code, ' '), product_id, practice_id, extract_date
    FROM parsed_prescriptions
    WHERE trim(product_code, ' ') <> ''
)
SELECT table_name, code, CASE WHEN concept_id IS NULL THEN 'malformed' ELSE 'unknown' END AS problem,
    count(*) AS records, count(DISTINCT practice_id) AS practices, min(extract_date) AS first_extract_date
FROM coded ANTI JOIN concept_terms USING (concept_id)
GROUP BY ALL
