-- The days of the last 365 that lie within 30 days from a preventer issue, counted one by one.
WITH supplied AS (
    SELECT practice_id, patient_id, indicator_date + unnest(range(30))::INTEGER AS day
    FROM delivered_indicators
    WHERE category = 'CorticosteroidsInhaled'
)
SELECT practice_id, patient_id, count(DISTINCT day) FILTER (day BETWEEN week_end - 364 AND week_end) AS covered_days,
    covered_days / 365 AS covered_share
FROM current_asthma_patients LEFT JOIN supplied USING (practice_id, patient_id)
GROUP BY practice_id, patient_id
