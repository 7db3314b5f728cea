WITH calls AS (
    SELECT
        request_id, status,
        list(folded_item) FILTER (target = 'UMR') AS umrs,
        count(*) FILTER (target <> 'UMR') > 0 AS selects_party,
        count(*) FILTER (target = 'TPA') > 0 AS selects_tpa
    FROM judged_calls
    LEFT JOIN call_selections USING (saved, request_id)
    WHERE saved AND report = 'export' AND bad_argument IS NULL
    GROUP BY request_id, status
), sections AS (
    SELECT request_id, umr, computed_section_key AS umr_rc_sn
    FROM calls
    JOIN call_selections USING (request_id)
    JOIN all_links ON party_role = target AND principal = folded_item AND is_alias
    WHERE saved AND (lead_backed OR NOT selects_tpa)
    UNION
    SELECT request_id, umr, umr_rc_sn FROM calls JOIN contracts ON NOT selects_party
)
SELECT DISTINCT request_id, umr_rc_cc_sn AS contract_key
FROM calls
JOIN sections USING (request_id)
JOIN contracts USING (umr_rc_sn)
WHERE (umrs IS NULL OR list_contains(umrs, lower(rtrim(sections.umr, ' '))))
    AND umr_rc_cc_sn IS NOT NULL AND bdx_status IS NOT NULL AND status IN ('all', if(bdx_status, 'active', 'inactive'))
