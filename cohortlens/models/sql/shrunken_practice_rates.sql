-- Practice rates pulled toward the network's by the learned variance between practices.
WITH own AS (
    SELECT year_week, measure, practice_id, denominator AS n, numerator / denominator AS p,
        sum(numerator) OVER peers / sum(denominator) OVER peers AS m
    FROM measure_counts
    WHERE scope = 'Practice' AND denominator > 0
    WINDOW peers AS (PARTITION BY year_week, measure)
), learned AS (
    SELECT *, greatest(0, sum(n * (p - m) ^ 2 - m * (1 - m)) OVER peers / sum(n) OVER peers) AS v
    FROM own
    WINDOW peers AS (PARTITION BY year_week, measure)
)
SELECT year_week, measure, practice_id, n AS denominator, p AS raw_rate, m AS network_rate,
    CASE WHEN v = 0 THEN m ELSE m + (p - m) * v / (v + m * (1 - m) / n) END AS shrunken_rate
FROM learned
