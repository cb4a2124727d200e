-- Weekly counts at all eight levels of detail.
SELECT year_week, coalesce(f.sex, 'All') AS sex, coalesce(f.age_band, 'All') AS age_band,
    coalesce(f.smoking_status, 'All') AS smoking_status, count(*) AS patients,
    count(*) FILTER (prevalent) AS asthma_patients, count(*) FILTER (exacerbation_class <> 'None') AS exacerbations,
    count(*) FILTER (f.reviewed) AS reviewed
FROM patient_week_features f
GROUP BY year_week, CUBE (f.sex, f.age_band, f.smoking_status)
