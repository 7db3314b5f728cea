WITH foreign_names AS (
    SELECT DISTINCT
        request_id, folded_item AS selected_name, caller_role AS party_role, lower(rtrim(role_value, ' ')) AS own_name
    FROM all_calls
    JOIN call_selections USING (saved, request_id)
    WHERE NOT saved AND report = 'export' AND target = caller_role AND NOT is_default AND item <> ''
)
SELECT
    request_id, selected_name, asked.party_role,
    count(theirs.section_key) - count(own.section_key) AS exposed_sections
FROM foreign_names AS asked
LEFT JOIN principal_sections AS theirs ON theirs.party_role = asked.party_role AND theirs.principal = selected_name
LEFT JOIN principal_sections AS own
    ON own.party_role = asked.party_role AND own.principal = own_name AND own.section_key = theirs.section_key
WHERE selected_name IS DISTINCT FROM own_name
GROUP BY ALL
