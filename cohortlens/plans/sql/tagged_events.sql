-- Eligible events, once per category of their concept.
SELECT data_source, 'concept' AS route, practice_id, patient_id, event_date AS indicator_date, category, age,
    extract_date, concept_id::VARCHAR AS code
FROM eligible_events JOIN clinical_codes USING (concept_id)
