-- Indicators under the full clinical rules against those under their subtree rules alone.
WITH before AS (
    SELECT DISTINCT practice_id, patient_id, event_date, category, true AS in_old
    FROM eligible_events JOIN rule_targets USING (concept_id) JOIN clinical_categories USING (category)
    WHERE element = 'subtree'
), after AS (
    SELECT DISTINCT practice_id, patient_id, event_date, category, true AS in_new
    FROM eligible_events JOIN clinical_codes USING (concept_id)
)
SELECT category, practice_id, count(*) FILTER (in_old AND in_new) AS kept, count(*) FILTER (in_old IS NULL) AS gained,
    count(*) FILTER (in_new IS NULL) AS stale
FROM before FULL JOIN after USING (practice_id, patient_id, event_date, category)
GROUP BY ALL
