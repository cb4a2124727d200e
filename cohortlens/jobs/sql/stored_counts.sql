-- The indicators per week, practice and category, and every count of the practice-week table.
SELECT 'indicators' AS table_name, yearweek(indicator_date)::INTEGER AS year_week, practice_id, category AS item,
    count(*) AS value
FROM load_patient_indicators
GROUP BY ALL
UNION ALL
SELECT 'practice_weeks', year_week, practice_id, item, value
FROM (
    UNPIVOT (
        SELECT * EXCLUDE (iso_year, iso_week, week_start, week_end, ratio_sd_including, ratio_sd_excluding)
        FROM build_practice_weeks
    ) ON COLUMNS(* EXCLUDE (year_week, practice_id)) INTO NAME item VALUE value
)
