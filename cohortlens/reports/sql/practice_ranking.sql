-- Each published practice's place among its peers, with their quartiles.
SELECT year_week, measure, practice_id, rate, count(*) OVER peers AS practices,
    rank() OVER (peers ORDER BY rate DESC) AS place,
    (rank() OVER (peers ORDER BY rate) - 1) / count(*) OVER peers AS share_below,
    quantile_cont(rate, 0.25) OVER peers AS lower_quartile,
    quantile_cont(rate, 0.5) OVER peers AS median_rate,
    quantile_cont(rate, 0.75) OVER peers AS upper_quartile
FROM publish_rates
WHERE scope = 'Practice' AND rate IS NOT NULL
WINDOW peers AS (PARTITION BY year_week, measure)
