-- Triggers at most 28 days apart, grouped into illnesses.
WITH gaps AS (
    SELECT *, trigger_date - lag(trigger_date) OVER (PARTITION BY practice_id, patient_id ORDER BY trigger_date) AS gap
    FROM hospital_links
), numbered AS (
    SELECT *,
        1 + count(*) FILTER (gap > 28) OVER (PARTITION BY practice_id, patient_id ORDER BY trigger_date) AS episode
    FROM gaps
)
SELECT practice_id, patient_id, episode::INTEGER AS episode_number, min(trigger_date) AS start_date,
    max(trigger_date) AS end_date, count(*) AS trigger_days, count(*) FILTER (prednisolone) AS prednisolone_days,
    CASE
        WHEN bool_or(casualty) THEN 'EmergencyDeptAttendance' WHEN bool_or(admission) THEN 'HospitalAdmission'
        WHEN bool_or(prednisolone) THEN 'Prednisolone' ELSE 'AsthmaAttack'
    END AS exacerbation_class
FROM numbered
GROUP BY ALL
