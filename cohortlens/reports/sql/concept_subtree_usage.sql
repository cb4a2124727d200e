-- Events and patients rolled up the hierarchy.
WITH members AS (
    SELECT ancestor_id AS root, concept_id FROM is_a_paths
    UNION SELECT ancestor_id, ancestor_id FROM is_a_paths
    UNION SELECT concept_id, concept_id FROM is_a_paths
)
SELECT root AS concept_id, count(DISTINCT m.concept_id) AS subtree_concepts,
    count(*) FILTER (e.concept_id = root) AS own_events, count(e.concept_id) AS subtree_events,
    count(DISTINCT (practice_id, patient_id)) FILTER (e.concept_id IS NOT NULL) AS subtree_patients
FROM members m LEFT JOIN clinical_events e ON e.concept_id = m.concept_id
GROUP BY root
