-- The whole network's measures by week, pooled over four weeks, and a year earlier.
WITH totals AS (
    SELECT year_week, week_start, measure, count(m.denominator) AS practices, sum(m.numerator)::BIGINT AS numerator,
        sum(m.denominator)::BIGINT AS denominator, sum(m.numerator) / nullif(sum(m.denominator), 0) AS rate
    FROM measure_counts m JOIN full_practice_weeks USING (year_week, practice_id)
    WHERE scope = 'Practice'
    GROUP BY ALL
)
SELECT * EXCLUDE (week_start),
    (
        SELECT sum(e.numerator) / nullif(sum(e.denominator), 0) FROM totals e
        WHERE e.measure = t.measure AND e.week_start BETWEEN t.week_start - 21 AND t.week_start
    ) AS rate_4_weeks,
    (SELECT e.rate FROM totals e WHERE e.measure = t.measure AND e.week_start = t.week_start - 364) AS rate_year_ago
FROM totals t
