-- Exacerbations over the days at risk, counted one day at a time.
WITH diagnosed AS (
    SELECT practice_id, patient_id, unnest(generate_series(
        greatest(start_date, DATE '2019-01-01'),
        least(end_date, (SELECT max(week_end) FROM reporting_weeks)),
        INTERVAL 1 DAY
    ))::DATE AS day
    FROM merged_risk_episodes
    WHERE risk_group = 'asthma' AND EXISTS (SELECT 1 FROM reporting_weeks)
)
SELECT d.practice_id, year(day)::INTEGER AS calendar_year, count(DISTINCT d.patient_id) AS patients,
    count(*) AS person_days, count(x.start_date) AS exacerbations,
    exacerbations * 36525 / person_days AS rate_per_100_years
FROM diagnosed d
SEMI JOIN registrations r ON r.practice_id = d.practice_id AND r.patient_id = d.patient_id
    AND day BETWEEN r.start_date AND coalesce(r.end_date, DATE '9999-12-31')
LEFT JOIN exacerbation_episodes x ON x.practice_id = d.practice_id AND x.patient_id = d.patient_id
    AND x.start_date = day
GROUP BY d.practice_id, calendar_year
