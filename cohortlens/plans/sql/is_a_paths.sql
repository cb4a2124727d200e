-- Every concept with each concept that it reaches by one or more is-a links.
WITH RECURSIVE paths(concept_id, ancestor_id) AS (
    SELECT child_id, parent_id FROM concept_links WHERE link_type = 'is_a'
    UNION
    SELECT p.concept_id, l.parent_id
    FROM paths p
    JOIN concept_links l ON l.child_id = p.ancestor_id AND l.link_type = 'is_a'
)
SELECT DISTINCT * FROM paths
