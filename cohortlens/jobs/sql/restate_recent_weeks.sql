-- The counts of the last eight weeks that change once the outage's deliveries have arrived.
WITH versions AS (
    SELECT *, false AS restated FROM practice_weeks_after_outage
    UNION ALL
    SELECT *, true FROM build_practice_weeks
), recent AS (
    SELECT * EXCLUDE (iso_year, iso_week, week_start, week_end, ratio_sd_including, ratio_sd_excluding)
    FROM versions
    WHERE week_end > (SELECT max(week_end) FROM reporting_weeks) - 8 * 7
)
SELECT year_week, practice_id, measure, max(value) FILTER (NOT restated) AS old_value,
    max(value) FILTER (restated) AS new_value
FROM (UNPIVOT recent ON COLUMNS(* EXCLUDE (year_week, practice_id, restated)) INTO NAME measure VALUE value)
GROUP BY ALL
HAVING old_value <> new_value
