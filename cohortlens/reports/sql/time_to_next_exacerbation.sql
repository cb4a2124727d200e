-- The Kaplan-Meier curve from a first exacerbation to a second.
WITH followed AS (
    SELECT practice_id, patient_id, exacerbation_class, x.end_date AS day_zero,
        least(max(coalesce(r.end_date, DATE '9999-12-31')), (SELECT max(week_end) FROM reporting_weeks)) AS last_day
    FROM exacerbation_episodes x JOIN registrations r USING (practice_id, patient_id)
    WHERE episode_number = 1 AND x.end_date BETWEEN r.start_date AND coalesce(r.end_date, DATE '9999-12-31')
        AND EXISTS (SELECT 1 FROM reporting_weeks)
    GROUP BY practice_id, patient_id, exacerbation_class, x.end_date
), exits AS (
    SELECT f.exacerbation_class, (coalesce(x.start_date, last_day) - day_zero)::INTEGER AS day_number,
        count(x.start_date) AS relapses, count(*) - count(x.start_date) AS censored
    FROM followed f
    LEFT JOIN exacerbation_episodes x ON x.practice_id = f.practice_id AND x.patient_id = f.patient_id
        AND x.episode_number = 2 AND x.start_date <= last_day
    WHERE last_day > day_zero
    GROUP BY ALL
), risk_sets AS (
    SELECT exacerbation_class, day_number,
        (sum(relapses + censored) OVER (PARTITION BY exacerbation_class ORDER BY day_number DESC))::BIGINT AS at_risk,
        relapses, censored
    FROM exits
)
SELECT *, product(1 - relapses / at_risk) OVER (PARTITION BY exacerbation_class ORDER BY day_number) AS survival
FROM risk_sets
