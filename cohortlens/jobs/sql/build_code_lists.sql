-- The concept, vendor and product lists.
SELECT 'concept' AS code_list, category, concept_id::VARCHAR AS code, condition_id, term
FROM concept_code_list
UNION ALL
SELECT 'vendor', category, vendor_code, condition_id, term
FROM vendor_codes JOIN condition_ids USING (category)
UNION ALL
SELECT 'product', category, concept_id::VARCHAR, condition_id, term
FROM product_codes JOIN condition_ids USING (category) LEFT JOIN best_terms USING (concept_id)
