-- Eligible prescriptions, once per route and drug class that they match.
WITH eligible AS (
    SELECT *
    FROM parsed_prescriptions
    SEMI JOIN data_sources USING (data_source)
    SEMI JOIN practice_usage USING (data_source, practice_id)
    WHERE age BETWEEN 0 AND 120 AND issue_date BETWEEN DATE '2019-01-01' AND extract_date
), matched AS (
    SELECT e.*, 'vendor' AS route, v.category, v.vendor_code AS code
    FROM eligible e JOIN vendor_codes v ON v.vendor_code = rtrim(e.vendor_code, ' ')
    WHERE lower(rtrim(clinical_system, ' ')) = 'emis web'
    UNION ALL
    SELECT e.*, 'product', p.category, p.concept_id::VARCHAR
    FROM eligible e JOIN product_codes p ON p.concept_id = e.product_id
)
SELECT data_source, route, practice_id, patient_id, issue_date AS indicator_date, category, age, extract_date, code
FROM matched
WHERE category <> 'Prednisolone' OR lower(rtrim(issue_type, ' ')) <> 'r'
