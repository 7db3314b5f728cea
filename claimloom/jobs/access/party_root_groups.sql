-- Walks down from the groups and from the parties whose parent is absent. What neither walk reaches is in a loop.
WITH RECURSIVE reached AS (
    SELECT party_role, party_id, 'rooted' AS outcome, party_id AS root_id, party_name AS root_name, 0 AS depth
    FROM all_parties
    WHERE parent_id IS NULL
    UNION ALL
    SELECT party_role, party_id, 'dangling', NULL, NULL, NULL
    FROM all_parties AS child
    WHERE parent_id NOT IN (SELECT party_id FROM all_parties WHERE party_role = child.party_role)
    UNION ALL
    SELECT child.party_role, child.party_id, outcome, root_id, root_name, depth + 1
    FROM all_parties AS child
    JOIN reached ON reached.party_role = child.party_role AND reached.party_id = child.parent_id
), sections AS (
    SELECT DISTINCT party_role, party_id, parent_id, section_key FROM all_links WHERE section_key IS NOT NULL
), hidden AS (
    SELECT party_role, party_id, count(*) AS claim_rows
    FROM sections
    JOIN reached USING (party_role, party_id)
    ANTI JOIN (SELECT party_role, parent_id AS root_id, section_key FROM sections)
        USING (party_role, root_id, section_key)
    JOIN claims ON umr_risk_section = section_key
    GROUP BY ALL
)
SELECT
    party_role, party_id, coalesce(outcome, 'loop') AS outcome, root_id, root_name, depth,
    coalesce(linked, 0) AS section_count,
    if(root_id IS NOT NULL, coalesce(claim_rows, 0), NULL) AS hidden_rows
FROM all_parties
LEFT JOIN reached USING (party_role, party_id)
LEFT JOIN (SELECT party_role, party_id, count(*) AS linked FROM sections GROUP BY ALL) USING (party_role, party_id)
LEFT JOIN hidden USING (party_role, party_id)
