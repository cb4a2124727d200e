-- The differential's indicators by week, category and weeks until their first delivery.
WITH arrivals AS (
    SELECT practice_id, patient_id, indicator_date, category, year_week,
        ((min(first_extract_date) - week_start) // 7)::INTEGER AS delay_weeks
    FROM all_candidates
    JOIN data_sources USING (data_source)
    JOIN reporting_weeks ON year_week = yearweek(indicator_date)
    WHERE kind = 'Differential'
    GROUP BY practice_id, patient_id, indicator_date, category, year_week, week_start
), counted AS (
    SELECT year_week, category, delay_weeks, count(*) AS indicators FROM arrivals GROUP BY ALL
)
SELECT *, sum(indicators) OVER (PARTITION BY year_week, category ORDER BY delay_weeks)
    / sum(indicators) OVER (PARTITION BY year_week, category) AS cumulative_share
FROM counted
