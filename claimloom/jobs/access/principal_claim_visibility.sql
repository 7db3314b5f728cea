WITH own AS (SELECT party_role, principal, list(folded_name) AS names FROM all_parties GROUP BY ALL)
SELECT
    party_role, principal,
    count(DISTINCT section_key) AS section_count,
    count(id) AS visible_rows,
    count(DISTINCT unique_market_reference_umr) AS visible_umrs,
    CASE WHEN party_role <> 'Underwriter' THEN count(id) FILTER (
        list_contains(names, lower(rtrim(if(party_role = 'TPA', tpa_name, coverholder_name), ' '))) IS NOT TRUE
    ) END AS foreign_rows
FROM principal_sections
JOIN own USING (party_role, principal)
LEFT JOIN claims ON umr_risk_section = section_key
GROUP BY party_role, principal
