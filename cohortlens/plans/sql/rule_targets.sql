-- Every concept that a clinical rule includes or excludes.
SELECT condition_name AS category, element, concept_id
FROM code_rules
WHERE element IN ('self', 'subtree', 'minus_self', 'minus_subtree') AND concept_id IS NOT NULL
UNION
SELECT r.condition_name, r.element, p.concept_id
FROM code_rules r
JOIN is_a_paths p ON p.ancestor_id = r.concept_id
WHERE r.element IN ('descendants', 'subtree', 'minus_subtree')
