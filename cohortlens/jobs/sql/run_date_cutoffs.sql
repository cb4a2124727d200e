-- Each week sees the deliveries up to the first usage run after its Sunday began.
SELECT year_week, min(end_time)::DATE AS cutoff
FROM reporting_weeks JOIN usage_runs ON end_time > week_end
GROUP BY ALL
