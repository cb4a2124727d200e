-- The weeks that some source covers whole for a practice, with their published columns.
SELECT DISTINCT year_week, year_week // 100 AS iso_year, year_week % 100 AS iso_week, week_start,
    week_start + 6 AS week_end, week_start || ' - ' || (week_start + 6) AS date_range, practice_id
FROM real_usage_weeks
WHERE NOT is_part_week
