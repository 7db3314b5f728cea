SELECT
    party_role, principal, section_key,
    bool_or(is_lead IS TRUE) AS has_lead, bool_or(is_lead IS FALSE) AS has_follow, bool_or(lead_backed) AS lead_backed
FROM all_links
WHERE principal IS NOT NULL AND section_key IS NOT NULL
GROUP BY ALL
