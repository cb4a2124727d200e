-- The asthma patients of the latest week, with its Sunday.
SELECT practice_id, patient_id, week_end
FROM asthma_weeks JOIN reporting_weeks USING (year_week)
WHERE year_week = (SELECT max(year_week) FROM reporting_weeks)
