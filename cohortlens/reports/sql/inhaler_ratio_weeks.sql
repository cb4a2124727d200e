-- Asthma patients' weeks with both reliever and preventer days.
SELECT year_week, practice_id, patient_id,
    count(*) FILTER (category IN ('Beta2AdrenoceptorAgonistsSelective', 'Antimuscarinics')) AS relievers,
    count(*) FILTER (category = 'CorticosteroidsInhaled') AS preventers,
    round(relievers / preventers, 8) AS ratio
FROM visible_indicators
WHERE indicator_date BETWEEN week_start AND week_end
GROUP BY year_week, practice_id, patient_id
HAVING relievers > 0 AND preventers > 0
