-- Crude rates from true counts moved to the middle of bands of six, where the denominator exceeds five bands.
WITH own AS (
    SELECT * FROM measure_counts WHERE scope = 'Practice'
), scoped AS (
    SELECT year_week, practice_id, scope, measure, numerator AS n, denominator AS d FROM own
    UNION ALL
    SELECT year_week, practice_id, 'WholeNetwork', measure, sum(numerator) OVER network, sum(denominator) OVER network
    FROM own
    WINDOW network AS (PARTITION BY year_week, measure)
)
SELECT year_week, practice_key, scope, measure, greatest((n + 5) // 6 * 6 - 3, n * 0)::BIGINT AS numerator,
    greatest((d + 5) // 6 * 6 - 3, d * 0)::BIGINT AS denominator,
    CASE WHEN d > 30 THEN round(numerator / denominator, 8) END AS rate
FROM scoped JOIN practice_keys USING (practice_id)
