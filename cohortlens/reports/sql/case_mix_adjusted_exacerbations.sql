-- Observed weeks with an exacerbation against the sum of the patients' stratum risks.
WITH risks AS (
    SELECT practice_id, year_week // 100 AS iso_year, (exacerbation_class <> 'None')::INTEGER AS affected,
        avg(affected) OVER (PARTITION BY year_week, age_band, sex, smoking_status) AS risk
    FROM patient_week_features
    WHERE prevalent
)
SELECT practice_id, iso_year, count(*) AS patient_weeks, sum(affected)::BIGINT AS observed, sum(risk) AS expected,
    observed / nullif(expected, 0) AS adjusted_ratio
FROM risks
GROUP BY practice_id, iso_year
