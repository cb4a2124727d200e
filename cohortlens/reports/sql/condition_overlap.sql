-- The concepts and patients that two conditions share.
WITH patients AS (
    SELECT DISTINCT category, practice_id, patient_id FROM library_codes JOIN clinical_events USING (concept_id)
), shared AS (
    SELECT a.category AS condition_a, b.category AS condition_b, true AS is_concept
    FROM library_codes a JOIN library_codes b USING (concept_id)
    UNION ALL
    SELECT a.category, b.category, false FROM patients a JOIN patients b USING (practice_id, patient_id)
), pairs AS (
    SELECT condition_a, condition_b, count(*) FILTER (is_concept) AS shared_concepts,
        count(*) FILTER (NOT is_concept) AS shared_patients
    FROM shared
    WHERE condition_a < condition_b
    GROUP BY ALL
), sizes AS (
    SELECT category, count(*) AS size FROM patients GROUP BY ALL
)
SELECT *, shared_patients / (
    (SELECT sum(size) FROM sizes WHERE category IN (condition_a, condition_b)) - shared_patients
) AS patient_jaccard
FROM pairs
