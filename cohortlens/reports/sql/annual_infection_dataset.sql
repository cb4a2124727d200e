-- Infection days per ISO year and practice, with and without asthma.
WITH weeks AS (
    SELECT year_week, practice_id, patient_id, onset_date IS NOT NULL AS has_asthma,
        unnest(['UpperRespiratoryInfection', 'InfluenzaLikeIllness', 'LowerRespiratoryInfection']) AS category
    FROM registered_panel LEFT JOIN asthma_weeks USING (year_week, practice_id, patient_id)
), infections AS (
    SELECT yearweek(indicator_date)::INTEGER AS year_week, practice_id, patient_id, category, count(*) AS days
    FROM delivered_indicators
    GROUP BY ALL
)
SELECT year_week // 100 AS iso_year, practice_id, has_asthma, category, count(*) AS patient_weeks,
    coalesce(sum(days), 0)::BIGINT AS infection_days, count(DISTINCT patient_id) FILTER (days > 0) AS infected_patients,
    infection_days * 1000 * 365.25 / (7 * patient_weeks) AS rate_per_1000_years
FROM weeks LEFT JOIN infections USING (year_week, practice_id, patient_id, category)
GROUP BY iso_year, practice_id, has_asthma, category
