-- The events of sharing patients that no notice deletes.
SELECT e.*
FROM main.clinical_events e
ANTI JOIN opted_out_patients USING (practice_id, patient_id)
ANTI JOIN fact_deletions d
    ON d.fact_table = 'clinical_events' AND d.practice_id = e.practice_id AND d.patient_id = e.patient_id
    AND d.fact_date IS NOT DISTINCT FROM e.event_date AND d.concept_id IS NOT DISTINCT FROM e.concept_id
    AND e.extract_date <= d.deleted_date
