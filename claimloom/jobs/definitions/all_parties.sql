-- The parties of the three roles, each with its direct parent.
WITH stacked AS (
    SELECT 'TPA' AS party_role, id, parent_id, tpa AS name FROM tpa_parties
    UNION ALL SELECT 'Coverholder', id, parent_id, coverholder FROM coverholder_parties
    UNION ALL SELECT 'Underwriter', id, parent_id, underwriter FROM underwriter_parties
)
SELECT
    child.party_role,
    child.id AS party_id,
    child.name AS party_name,
    lower(rtrim(child.name, ' ')) AS folded_name,
    child.parent_id,
    parent.name AS parent_name,
    lower(rtrim(parent.name, ' ')) AS principal,
    parent.id IS NOT NULL AND parent.parent_id IS NULL AS is_alias,
    coalesce(if(child.parent_id IS NULL, child.name, parent.name), 'Missing') AS resolved_name,
    true AS party_exists
FROM stacked AS child
LEFT JOIN stacked AS parent ON parent.party_role = child.party_role AND parent.id = child.parent_id
