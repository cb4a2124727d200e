-- For every asthma patient's week, all of the patient's indicators that had been delivered by its cutoff.
SELECT year_week, week_start, week_end, practice_id, patient_id, indicator_date, category
FROM asthma_weeks
JOIN reporting_weeks USING (year_week)
JOIN week_cutoffs USING (year_week)
JOIN delivered_indicators USING (practice_id, patient_id)
WHERE delivered_on <= cutoff AND indicator_date <= week_end + 7
