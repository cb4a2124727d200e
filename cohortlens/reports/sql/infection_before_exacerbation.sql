-- Exacerbations by whether the fortnight before, and the one before that, had an infection.
WITH cases AS (
    SELECT *, unnest(['UpperRespiratoryInfection', 'InfluenzaLikeIllness', 'LowerRespiratoryInfection']) AS category
    FROM exacerbation_episodes
), exposed AS (
    SELECT practice_id, patient_id, episode_number, category, exacerbation_class,
        count(*) FILTER (start_date - indicator_date BETWEEN 1 AND 14) > 0 AS recent,
        count(*) FILTER (start_date - indicator_date BETWEEN 15 AND 28) > 0 AS control
    FROM cases LEFT JOIN delivered_indicators USING (practice_id, patient_id, category)
    GROUP BY ALL
)
SELECT category, exacerbation_class, count(*) FILTER (recent > control) AS recent_only,
    count(*) FILTER (control > recent) AS control_only, count(*) FILTER (recent AND control) AS both_windows,
    count(*) FILTER (NOT (recent OR control)) AS neither, recent_only / nullif(control_only, 0) AS odds_ratio
FROM exposed
GROUP BY category, exacerbation_class
