-- The spread of patients' ratios with and without each practice, from the patients themselves.
SELECT year_week, own.practice_id,
    count(*) FILTER (r.practice_id = own.practice_id) AS patients,
    count(*) FILTER (r.practice_id <> own.practice_id) AS peer_patients,
    count(DISTINCT r.practice_id) - 1 AS peer_practices,
    round(stddev_samp(ratio), 8) AS ratio_sd_including,
    round(stddev_samp(ratio) FILTER (r.practice_id <> own.practice_id), 8) AS ratio_sd_excluding
FROM (SELECT DISTINCT year_week, practice_id FROM inhaler_ratio_weeks) own
JOIN inhaler_ratio_weeks r USING (year_week)
GROUP BY year_week, own.practice_id
