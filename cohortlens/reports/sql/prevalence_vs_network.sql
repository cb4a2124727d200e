-- Each practice's prevalence beside that of the rest of the network.
SELECT year_week, practice_id, own.numerator AS asthma_patients, own.denominator AS patients,
    rest.numerator AS network_asthma_patients, rest.denominator AS network_patients, own.rate, own.lci, own.uci,
    rest.rate AS network_rate,
    CASE
        WHEN own.rate IS NULL OR rest.rate IS NULL THEN NULL
        WHEN own.lci > rest.rate THEN 'above' WHEN own.uci < rest.rate THEN 'below' ELSE 'similar'
    END AS verdict
FROM rates_with_bounds own JOIN rates_with_bounds rest USING (year_week, practice_id, measure)
WHERE measure = 'AsthmaPrevalence' AND own.scope = 'Practice' AND rest.scope = 'Network'
