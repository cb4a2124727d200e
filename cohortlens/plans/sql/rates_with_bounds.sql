-- Crude and standardised rates with their 95% Wilson bounds, before practices without a key are dropped.
SELECT year_week, practice_id, scope, measure, numerator, denominator, round(p, 8) AS rate,
    round((p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n), 8) + 0 AS lci,
    round((p + z * z / (2 * n) + z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n), 8) AS uci
FROM (
    SELECT *, nullif(denominator, 0)::DOUBLE AS n, coalesce(standardised, numerator / n) AS p, 1.96::DOUBLE AS z
    FROM (
        SELECT * FROM measure_counts
        UNION ALL BY NAME
        SELECT * RENAME (rate AS standardised), 'StandardisedAsthmaRate' AS measure FROM standardised_rates
    )
)
