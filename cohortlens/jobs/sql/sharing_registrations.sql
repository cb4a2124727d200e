-- The spells of the patients who have not opted out.
SELECT * FROM main.registrations ANTI JOIN opted_out_patients USING (practice_id, patient_id)
