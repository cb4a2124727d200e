-- Distinct patients with a trigger in each week's 35-day window.
SELECT date_trunc('week', indicator_date)::DATE + days_later AS week_start, practice_id,
    count(DISTINCT patient_id) AS patients,
    count(DISTINCT patient_id) FILTER (category = 'AsthmaExacerbation') AS attack_patients,
    count(DISTINCT patient_id) FILTER (category = 'Prednisolone') AS prednisolone_patients
FROM (SELECT *, unnest([0, 7, 14, 21, 28]) AS days_later FROM tagged_facts)
WHERE category IN ('AsthmaExacerbation', 'Prednisolone')
GROUP BY ALL
