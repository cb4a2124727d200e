-- Each practice's reliever-to-preventer ratio and that of the rest of the network, with normal intervals.
WITH taken AS (
    SELECT year_week, practice_id, inhaled_relievers, preventers, ratio_sd_including, ratio_sd_excluding, week_sd
    FROM full_practice_weeks
    JOIN (SELECT DISTINCT year_week, ratio_sd_including AS week_sd FROM build_practice_weeks) USING (year_week)
    LEFT JOIN build_practice_weeks USING (year_week, practice_id)
), scoped AS (
    SELECT year_week, practice_id, 'Practice' AS scope, inhaled_relievers AS relievers, preventers,
        ratio_sd_including AS ratio_sd
    FROM taken
    UNION ALL
    SELECT year_week, practice_id, 'Network',
        (sum(inhaled_relievers) OVER week - coalesce(inhaled_relievers, 0))::BIGINT,
        (sum(preventers) OVER week - coalesce(preventers, 0))::BIGINT,
        coalesce(ratio_sd_excluding, week_sd)
    FROM taken
    WINDOW week AS (PARTITION BY year_week)
)
SELECT w.*, scope, practice_key, relievers, preventers, ratio_sd,
    round(relievers / nullif(preventers, 0), 8) AS ratio,
    round(relievers / nullif(preventers, 0) - 1.96 * ratio_sd / sqrt(preventers), 8) AS lci,
    round(relievers / nullif(preventers, 0) + 1.96 * ratio_sd / sqrt(preventers), 8) AS uci
FROM full_practice_weeks w
JOIN scoped USING (year_week, practice_id)
JOIN practice_keys USING (practice_id)
