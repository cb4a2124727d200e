-- What every source and route offers, events and drugs together.
SELECT *, 'C' AS category_type, 'concept' AS route FROM event_candidates
UNION ALL BY NAME
SELECT *, 'D' AS category_type FROM drug_candidates
