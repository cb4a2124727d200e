-- Maximal periods of one settled smoking status.
WITH changes AS (
    SELECT * FROM settled_smoking_days
    QUALIFY smoking_status IS DISTINCT FROM
        lag(smoking_status) OVER (PARTITION BY practice_id, patient_id ORDER BY status_date)
)
SELECT practice_id, patient_id, status_date AS valid_from,
    lead(status_date) OVER (PARTITION BY practice_id, patient_id ORDER BY status_date) - 1 AS valid_to, smoking_status
FROM changes
