-- Practices' inhaler ratios over the week and the twelve before it.
WITH patients AS (
    SELECT year_week, practice_id, patient_id,
        count(*) FILTER (category IN ('Beta2AdrenoceptorAgonistsSelective', 'Antimuscarinics')) AS reliever_days,
        count(*) FILTER (category = 'CorticosteroidsInhaled') AS preventer_days
    FROM visible_indicators
    WHERE indicator_date BETWEEN week_start - 84 AND week_end
    GROUP BY ALL
), practices AS (
    SELECT year_week, practice_id, count(*) AS patients, sum(reliever_days)::BIGINT AS relievers,
        sum(preventer_days)::BIGINT AS preventers
    FROM patients
    WHERE reliever_days > 0 AND preventer_days > 0
    GROUP BY ALL
)
SELECT *, relievers / preventers AS ratio, sum(relievers) OVER peers / sum(preventers) OVER peers AS network_ratio
FROM practices
WINDOW peers AS (PARTITION BY year_week ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
