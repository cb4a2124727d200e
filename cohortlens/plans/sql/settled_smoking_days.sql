-- Each recorded day with the status that holds from it on.
WITH ranked AS (
    SELECT practice_id, patient_id, status_date,
        min(list_position(['activesmoker', 'non-smoker', 'ex-smoker'], lower(rtrim(status, ' ')))) AS rank
    FROM smoking_events
    WHERE status_date IS NOT NULL
    GROUP BY ALL
)
SELECT practice_id, patient_id, status_date,
    CASE
        WHEN rank = 1 THEN 'ActiveSmoker'
        WHEN EXISTS (
            SELECT 1 FROM ranked e
            WHERE e.practice_id = d.practice_id AND e.patient_id = d.patient_id
                AND e.status_date <= d.status_date AND e.rank <> 2
        ) THEN 'Ex-Smoker'
        ELSE 'Non-smoker'
    END AS smoking_status
FROM ranked d
WHERE rank IS NOT NULL
