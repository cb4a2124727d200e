-- Groups of concepts that can reach each other.
WITH groups AS (
    SELECT up.concept_id, min(up.ancestor_id) AS cycle_id, count(*) AS cycle_size
    FROM is_a_paths up
    JOIN is_a_paths back ON back.concept_id = up.ancestor_id AND back.ancestor_id = up.concept_id
    GROUP BY ALL
)
SELECT *, (
    SELECT count(*) FROM is_a_paths p
    WHERE p.ancestor_id = g.cycle_id AND p.concept_id NOT IN (SELECT concept_id FROM groups WHERE cycle_id = g.cycle_id)
) AS concepts_below
FROM groups g
