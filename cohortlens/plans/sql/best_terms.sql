-- One term per concept: the lowest preferred one, else the lowest synonym.
SELECT concept_id, first(term ORDER BY term_type, term) AS term
FROM concept_terms
WHERE term_type IN ('preferred', 'synonym')
GROUP BY ALL
