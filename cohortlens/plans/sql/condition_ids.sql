-- The lowest id under which the library holds each condition.
SELECT condition_name AS category, min(condition_id) AS condition_id FROM code_rules GROUP BY ALL
