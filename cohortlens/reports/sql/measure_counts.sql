-- Numerators and denominators for every expected practice-week, in both scopes.
WITH counts AS (
    UNPIVOT (
        SELECT * EXCLUDE (iso_year, iso_week, week_start, week_end, ratio_sd_including, ratio_sd_excluding)
        FROM build_practice_weeks
        WHERE trim(practice_id, ' ') <> ''
    ) ON COLUMNS(* EXCLUDE (year_week, practice_id)) INTO NAME column_name VALUE value
), measured AS (
    SELECT year_week, practice_id, measure, n.value AS numerator, d.value AS denominator
    FROM measure_columns m
    JOIN counts n ON replace(n.column_name, '_', '') = lower(m.measure)
    JOIN (SELECT * RENAME (column_name AS denominator_column) FROM counts) d
        USING (year_week, practice_id, denominator_column)
), own AS (
    SELECT *
    FROM (
        SELECT year_week, practice_id, unnest((SELECT list(measure) FROM measure_columns)) AS measure
        FROM full_practice_weeks
        WHERE year_week >= 201901
    )
    LEFT JOIN measured USING (year_week, practice_id, measure)
)
SELECT year_week, practice_id, 'Practice' AS scope, measure, numerator, denominator FROM own
UNION ALL
SELECT year_week, practice_id, 'Network', measure,
    (sum(numerator) OVER network - coalesce(numerator, 0))::BIGINT,
    (sum(denominator) OVER network - coalesce(denominator, 0))::BIGINT
FROM own
WINDOW network AS (PARTITION BY year_week, measure)
