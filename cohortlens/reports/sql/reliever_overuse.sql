-- Patients with twelve or more reliever days within 365 days.
WITH reliever_days AS (
    SELECT DISTINCT practice_id, patient_id, indicator_date AS day
    FROM delivered_indicators
    WHERE category IN ('Beta2AdrenoceptorAgonistsSelective', 'Antimuscarinics')
), counted AS (
    SELECT practice_id, patient_id, d.day, count(*) AS days
    FROM reliever_days d JOIN reliever_days earlier USING (practice_id, patient_id)
    WHERE earlier.day BETWEEN d.day - 364 AND d.day
    GROUP BY ALL
), flagged AS (
    SELECT practice_id, patient_id, min(day) AS first_flag_date, first(day ORDER BY days DESC, day) AS peak_date,
        max(days) AS peak_reliever_days
    FROM counted
    WHERE days >= 12
    GROUP BY ALL
)
SELECT *, (
    SELECT count(*) FROM delivered_indicators i
    WHERE i.practice_id = f.practice_id AND i.patient_id = f.patient_id AND category = 'CorticosteroidsInhaled'
        AND indicator_date BETWEEN peak_date - 364 AND peak_date
) AS preventer_days
FROM flagged f
