-- Every concept's ancestors with the fewest links to each.
WITH RECURSIVE paths(concept_id, ancestor_id, distance) USING KEY (concept_id, ancestor_id) AS (
    SELECT DISTINCT child_id, parent_id, 1 FROM concept_links WHERE link_type = 'is_a'
    UNION ALL
    SELECT DISTINCT p.concept_id, l.parent_id, p.distance + 1
    FROM paths p
    JOIN concept_links l ON l.child_id = p.ancestor_id AND l.link_type = 'is_a'
    ANTI JOIN recurring.paths seen ON seen.concept_id = p.concept_id AND seen.ancestor_id = l.parent_id
)
SELECT * FROM paths WHERE concept_id <> ancestor_id
