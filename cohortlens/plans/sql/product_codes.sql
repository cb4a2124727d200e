-- The products with an ingredient of each drug class.
SELECT DISTINCT r.category, l.child_id AS concept_id
FROM drug_rules r
JOIN concept_links l ON l.parent_id = r.concept_id AND l.link_type = 'has_ingredient'
WHERE r.element = 'ingredient'
