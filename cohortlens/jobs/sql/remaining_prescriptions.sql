-- The prescriptions of sharing patients that no notice deletes.
SELECT p.*
FROM main.prescriptions p
ANTI JOIN opted_out_patients USING (practice_id, patient_id)
ANTI JOIN fact_deletions d
    ON d.fact_table = 'prescriptions' AND d.practice_id = p.practice_id AND d.patient_id = p.patient_id
    AND d.fact_date IS NOT DISTINCT FROM p.issue_date AND d.vendor_code IS NOT DISTINCT FROM p.vendor_code
    AND d.product_code IS NOT DISTINCT FROM p.product_code AND p.extract_date <= d.deleted_date
