WITH reported AS (
    SELECT 'TPA' AS party_role, lower(rtrim(tpa_name, ' ')) AS name FROM claims
    UNION ALL SELECT 'Coverholder', lower(rtrim(coverholder_name, ' ')) FROM claims
)
SELECT
    party_role, parent_id AS group_id, parent_name AS group_name, party_id AS alias_id, party_name AS alias_name,
    (SELECT count(DISTINCT section_key) FROM all_links WHERE party_role = own.party_role AND party_id = own.party_id)
        AS section_count,
    CASE WHEN party_role <> 'Underwriter'
        THEN (SELECT count(*) FROM reported WHERE party_role = own.party_role AND name = folded_name)
    END AS reported_rows
FROM all_parties AS own
WHERE is_alias
