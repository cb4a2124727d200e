-- The concepts of every condition in the rule library.
SELECT category, concept_id FROM rule_targets WHERE element NOT LIKE 'minus%'
EXCEPT
SELECT category, concept_id FROM rule_targets WHERE element LIKE 'minus%'
