-- Control limits around the network's rate, widened by the variance between practices.
WITH scored AS (
    SELECT year_week, measure, practice_id, denominator, numerator / denominator AS rate,
        sum(numerator) OVER peers / sum(denominator) OVER peers AS m, count(*) OVER peers AS k
    FROM measure_counts
    WHERE scope = 'Practice' AND denominator > 0
    WINDOW peers AS (PARTITION BY year_week, measure)
), weighted AS (
    SELECT *, denominator / nullif(m * (1 - m), 0) AS w, coalesce((rate - m) * sqrt(w), 0) AS z FROM scored
), clamped AS (
    SELECT *, least(greatest(z, quantile_cont(z, 0.1) OVER peers), quantile_cont(z, 0.9) OVER peers) AS c
    FROM weighted
    WINDOW peers AS (PARTITION BY year_week, measure)
), dispersed AS (
    SELECT *, avg(c * c) OVER peers AS dispersion, sum(w) OVER peers AS w1, sum(w * w) OVER peers AS w2
    FROM clamped
    WINDOW peers AS (PARTITION BY year_week, measure)
), widened AS (
    SELECT *, CASE WHEN k = 1 OR w IS NULL THEN 0 ELSE greatest(0, (k * dispersion - k + 1) / (w1 - w2 / w1)) END AS t,
        coalesce(sqrt(1 / w + t), 0) AS error
    FROM dispersed
)
SELECT year_week, measure, practice_id, denominator, rate, m AS network_rate, dispersion, t AS between_variance,
    greatest(m - 1.96 * error, 0) AS lower_95, least(m + 1.96 * error, 1) AS upper_95,
    greatest(m - 3.09 * error, 0) AS lower_998, least(m + 3.09 * error, 1) AS upper_998,
    CASE WHEN rate > upper_998 THEN 'high' WHEN rate < lower_998 THEN 'low' ELSE 'within' END AS signal
FROM widened
