-- Every ISO week from 201901 to the latest one that is full somewhere and processed.
WITH latest AS (
    SELECT max(week_start) AS monday FROM full_practice_weeks WHERE week_end < (SELECT max(end_time) FROM usage_runs)
), mondays AS (
    SELECT unnest(generate_series(DATE '2018-12-31', monday, INTERVAL 7 DAY))::DATE AS monday FROM latest
)
SELECT yearweek(monday)::INTEGER AS year_week, isoyear(monday)::INTEGER AS iso_year, week(monday)::INTEGER AS iso_week,
    monday AS week_start, monday + 6 AS week_end, monday - 84 AS lead_in_start,
    monday || ' - ' || (monday + 6) AS date_range,
    (SELECT count(*) FROM full_practice_weeks f WHERE f.week_start = monday) AS practices
FROM mondays
