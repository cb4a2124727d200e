-- The rules of the study's four drug classes.
SELECT condition_name AS category, element, concept_id, rtrim(vendor_code, ' ') AS vendor_code, description
FROM code_rules
WHERE condition_name IN (
    'CorticosteroidsInhaled', 'Antimuscarinics', 'Beta2AdrenoceptorAgonistsSelective', 'Prednisolone'
)
