-- The published rates and ratios under common column names.
SELECT year_week, practice_id, scope, measure, numerator, denominator, rate, uci FROM publish_rates
UNION ALL
SELECT year_week, practice_id, scope, 'RelieverPreventerRatio', relievers, preventers, ratio, uci FROM publish_ratios
