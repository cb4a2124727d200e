-- Prevalence weighted by the standard population's age bands.
SELECT year_week, practice_id, scope, sum(m.numerator)::BIGINT AS numerator, sum(m.denominator)::BIGINT AS denominator,
    round(sum(weight * m.numerator / nullif(m.denominator, 0))::DECIMAL(18, 10), 4)::DOUBLE AS rate
FROM measure_counts m
JOIN population_weights USING (measure)
GROUP BY ALL
