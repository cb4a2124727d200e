-- Runs of weeks without figures, by reason.
WITH opened AS (
    SELECT practice_id, min(year_week) AS first_full
    FROM full_practice_weeks SEMI JOIN reporting_weeks USING (year_week)
    GROUP BY ALL
), due AS (
    SELECT practice_id, year_week FROM opened JOIN reporting_weeks ON year_week >= first_full
), judged AS (
    SELECT practice_id, year_week,
        CASE WHEN partial IS NULL THEN 'missing' WHEN partial THEN 'part_week' WHEN patients IS NULL THEN 'no_patients'
        END AS reason
    FROM due
    LEFT JOIN (SELECT practice_id, year_week, bool_and(is_part_week) AS partial FROM real_usage_weeks GROUP BY ALL)
        USING (practice_id, year_week)
    LEFT JOIN (SELECT practice_id, year_week, count(*) AS patients FROM registered_panel GROUP BY ALL)
        USING (practice_id, year_week)
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY practice_id ORDER BY year_week)
        - row_number() OVER (PARTITION BY practice_id, reason ORDER BY year_week) AS run
    FROM judged
)
SELECT practice_id, min(year_week) AS first_week, max(year_week) AS last_week, count(*)::INTEGER AS weeks, reason,
    practice_id IN (SELECT practice_id FROM practice_keys) AS has_key
FROM runs
WHERE reason IS NOT NULL
GROUP BY practice_id, reason, run
