-- Control figures for the seven tables of a full run.
SELECT code_list || '_list' AS table_name, count(code) AS row_count, NULL::BIGINT AS practices,
    NULL::INTEGER AS first_week, NULL::INTEGER AS last_week, NULL::BIGINT AS control_total
FROM (SELECT unnest(['concept', 'vendor', 'product']) AS code_list) LEFT JOIN build_code_lists USING (code_list)
GROUP BY code_list
UNION ALL
SELECT 'indicators', count(*), count(DISTINCT practice_id), min(yearweek(indicator_date))::INTEGER,
    max(yearweek(indicator_date))::INTEGER, sum(age)::BIGINT
FROM load_patient_indicators
UNION ALL
SELECT 'practice_weeks', count(*), count(DISTINCT practice_id), min(year_week), max(year_week),
    sum(asthma_prevalence)::BIGINT
FROM build_practice_weeks
UNION ALL
SELECT 'rates', count(*), count(DISTINCT practice_id), min(year_week), max(year_week), sum(numerator)::BIGINT
FROM publish_rates
UNION ALL
SELECT 'ratios', count(*), count(DISTINCT practice_id), min(year_week), max(year_week), sum(relievers)::BIGINT
FROM publish_ratios
