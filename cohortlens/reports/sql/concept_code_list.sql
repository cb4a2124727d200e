-- The study's clinical codes with their labels.
SELECT category, concept_id, condition_id, term
FROM clinical_codes JOIN condition_ids USING (category) LEFT JOIN best_terms USING (concept_id)
