-- Four or more consecutive weeks with a practice's interval clear of the network's.
WITH directed AS (
    SELECT practice_id, measure, year_week, own.week_start, own.rate - rest.rate AS gap,
        CASE WHEN own.lci > rest.uci THEN 'high' WHEN own.uci < rest.lci THEN 'low' END AS direction
    FROM publish_rates own JOIN publish_rates rest USING (year_week, practice_id, measure)
    WHERE own.scope = 'Practice' AND rest.scope = 'Network'
), runs AS (
    SELECT *,
        week_start - 7 * row_number() OVER (PARTITION BY practice_id, measure, direction ORDER BY year_week)::INTEGER
            AS run
    FROM directed
    WHERE direction IS NOT NULL
)
SELECT practice_id, measure, min(year_week) AS first_week, max(year_week) AS last_week, count(*)::INTEGER AS weeks,
    direction, avg(gap) AS mean_gap
FROM runs
GROUP BY practice_id, measure, direction, run
HAVING count(*) >= 4
