-- The published rates of the practices that have a key.
SELECT w.*, scope, practice_key, measure, numerator, denominator, rate, lci, uci
FROM full_practice_weeks w
JOIN rates_with_bounds USING (year_week, practice_id)
JOIN practice_keys USING (practice_id)
