-- The principals of each saved facets or browse call, whose role_value is a comma list.
SELECT request_id, caller_role AS party_role, lower(rtrim(unnest(string_split(role_value, ',')), ' ')) AS principal
FROM all_calls
WHERE saved AND report <> 'export'
