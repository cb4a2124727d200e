-- The latest week's patients without asthma who had two or more inhaler days in the last twelve months.
WITH treated AS (
    SELECT practice_id, patient_id, age, week_end, count(DISTINCT indicator_date) AS inhaler_days,
        max(indicator_date) AS last_inhaler_date
    FROM registered_panel
    JOIN (SELECT max(year_week) AS year_week, max(week_end) AS week_end FROM reporting_weeks) USING (year_week)
    JOIN delivered_indicators USING (practice_id, patient_id)
    ANTI JOIN asthma_weeks USING (year_week, practice_id, patient_id)
    WHERE category IN ('CorticosteroidsInhaled', 'Beta2AdrenoceptorAgonistsSelective', 'Antimuscarinics')
        AND indicator_date BETWEEN week_end - INTERVAL 12 MONTH AND week_end
    GROUP BY ALL
)
SELECT * EXCLUDE (week_end), EXISTS (
    SELECT 1 FROM episodes e
    WHERE e.practice_id = t.practice_id AND e.patient_id = t.patient_id
        AND lower(rtrim(risk_group, ' ')) = 'asthma' AND start_date <= week_end
) AS had_asthma
FROM treated t
WHERE inhaler_days >= 2
