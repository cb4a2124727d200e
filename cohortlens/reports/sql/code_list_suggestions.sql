-- The 20 unlisted concepts per category with the highest lift over visits.
WITH recorded AS (
    SELECT DISTINCT (practice_id, patient_id, event_date) AS visit, concept_id
    FROM clinical_events
    WHERE event_date IS NOT NULL AND concept_id <> 0
), tagged AS (
    SELECT DISTINCT visit, category FROM recorded JOIN clinical_codes USING (concept_id)
), pairs AS (
    SELECT category, concept_id, count(*) AS together FROM tagged JOIN recorded USING (visit) GROUP BY ALL
)
SELECT category, concept_id,
    row_number() OVER (PARTITION BY category ORDER BY together / concept_visits DESC, concept_id)::INTEGER AS place,
    together, concept_visits,
    together * (SELECT count(DISTINCT visit) FROM recorded) / (category_visits * concept_visits) AS lift
FROM pairs
JOIN (SELECT concept_id, count(*) AS concept_visits FROM recorded GROUP BY ALL) USING (concept_id)
JOIN (SELECT category, count(*) AS category_visits FROM tagged GROUP BY ALL) USING (category)
ANTI JOIN clinical_codes USING (category, concept_id)
WHERE together >= 5
QUALIFY place <= 20
