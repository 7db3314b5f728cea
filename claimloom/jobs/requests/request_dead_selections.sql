WITH live AS (
    SELECT party_role AS target, principal AS folded_item FROM all_links
    UNION SELECT 'UMR', lower(rtrim(umr, ' ')) FROM contracts
)
SELECT
    parameter_name, folded_item AS item, count(DISTINCT request_id) AS request_count,
    min(requested_at) AS first_requested, max(requested_at) AS last_requested
FROM call_selections
JOIN requests USING (request_id)
ANTI JOIN live USING (target, folded_item)
WHERE NOT saved AND NOT is_default
GROUP BY parameter_name, folded_item
