-- Prevalence and incidence on every disease register.
WITH listed AS (
    SELECT year_week, practice_id, patient_id, lower(rtrim(e.risk_group, ' ')) AS risk_group,
        bool_and(start_date >= lead_in_start) AS is_new
    FROM registered_panel JOIN reporting_weeks USING (year_week) JOIN episodes e USING (practice_id, patient_id)
    WHERE start_date <= week_end AND end_date >= week_start
    GROUP BY ALL
)
SELECT year_week, practice_id, risk_group, patients, count(*) AS prevalent, count(*) FILTER (is_new) AS incident,
    count(onset_date) AS with_asthma
FROM listed
JOIN (SELECT year_week, practice_id, count(*) AS patients FROM registered_panel GROUP BY ALL)
    USING (year_week, practice_id)
LEFT JOIN asthma_weeks USING (year_week, practice_id, patient_id)
GROUP BY ALL
