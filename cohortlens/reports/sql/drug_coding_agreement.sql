-- Drug indicators by the routes that find them.
WITH found AS (
    SELECT practice_id, patient_id, indicator_date, category, list_sort(list(DISTINCT route)) AS routes
    FROM drug_candidates
    GROUP BY ALL
)
SELECT practice_id, category, count(*) FILTER (len(routes) = 2) AS both_routes,
    count(*) FILTER (routes = ['vendor']) AS vendor_only, count(*) FILTER (routes = ['product']) AS product_only,
    both_routes / count(*) AS agreement
FROM found
GROUP BY practice_id, category
