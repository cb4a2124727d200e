-- Violations of each input's key, required columns and text widths.
WITH checked AS (
    SELECT 'clinical_events' AS table_name, count(*) AS row_count,
        count(*) - count(DISTINCT (data_source, practice_id, patient_id, event_date, concept_id)) AS key,
        count(*) FILTER (event_date IS NULL OR age IS NULL OR concept_id IS NULL) AS required,
        count(*) FILTER (length(practice_id) > 6) AS width
    FROM clinical_events
    UNION ALL
    SELECT 'prescriptions', count(*),
        count(*) - count(DISTINCT (data_source, practice_id, patient_id, issue_date, vendor_code, product_code)),
        count(*) FILTER (issue_date IS NULL OR age IS NULL),
        count(*) FILTER (length(practice_id) > 6 OR length(vendor_code) > 20)
    FROM prescriptions
    UNION ALL
    SELECT 'registrations', count(*),
        count(*) - count(DISTINCT (practice_id, patient_id, start_date)),
        count(*) FILTER (birthday IS NULL),
        count(*) FILTER (length(practice_id) > 6 OR length(sex) > 1)
    FROM registrations
    UNION ALL
    SELECT 'episodes', count(*),
        count(*) - count(DISTINCT (practice_id, patient_id, risk_group, start_date)),
        count(*) FILTER (start_date IS NULL),
        count(*) FILTER (length(practice_id) > 6)
    FROM episodes
    UNION ALL
    SELECT 'practice_usage', count(*),
        count(*) FILTER (NOT is_part_week)
            - count(DISTINCT (practice_id, iso_year, iso_week)) FILTER (NOT is_part_week),
        count(*) FILTER (iso_year IS NULL OR iso_week IS NULL),
        count(*) FILTER (length(practice_id) > 6 OR length(data_source) > 100)
    FROM practice_usage
)
SELECT table_name, check_name, row_count, violations
FROM (UNPIVOT checked ON key, required, width INTO NAME check_name VALUE violations)
