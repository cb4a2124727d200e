-- The concepts of the study's clinical conditions.
SELECT category, concept_id FROM library_codes JOIN clinical_categories USING (category)
