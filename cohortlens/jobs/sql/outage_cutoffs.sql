-- No week sees the deliveries of the last 28 reported days.
SELECT year_week, max(week_end) OVER () - 28 AS cutoff FROM reporting_weeks
