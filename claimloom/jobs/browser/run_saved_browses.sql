WITH calls AS (
    SELECT * FROM judged_calls WHERE saved AND report = 'browse' AND bad_argument IS NULL
), visible AS (
    SELECT request_id, bdx_key, is_reserved, is_open FROM calls JOIN keyed_claims ON caller_role = 'admin'
    UNION
    SELECT request_id, bdx_key, is_reserved, is_open
    FROM saved_callers
    JOIN principal_sections AS granted USING (party_role, principal)
    JOIN keyed_claims ON umr_risk_section = granted.section_key
), statuses AS (
    SELECT request_id, bdx_key, bool_or(is_reserved) AS any_reserved, bool_or(is_open) AS any_open
    FROM visible
    GROUP BY ALL
), matches AS (
    SELECT DISTINCT
        request_id, sort_by, contracts.*,
        if(any_reserved, '1', '0') AS reserve_status, if(any_open, '1', '0') AS claim_status
    FROM calls
    JOIN statuses USING (request_id)
    JOIN contracts ON umr_rc_cc_sn = bdx_key
    WHERE bdx_status IS NOT NULL AND status IN ('all', if(bdx_status, 'active', 'inactive'))
        AND contracts.fcp_status IS NOT NULL
        AND lower(rtrim(calls.fcp_status, ' ')) IN ('all', if(contracts.fcp_status, 'active', 'inactive'))
        AND lower(rtrim(reserve, ' ')) IN ('all', any_reserved::VARCHAR)
        AND lower(rtrim(calls.claim_status, ' ')) IN ('all', any_open::VARCHAR)
        AND list_bool_or([x ILIKE concat('%', search_text, '%') FOR x IN [umr, risk_code, section_no, cat_code]])
), terms AS (
    -- As text, every column but the id already sorts in its own order.
    SELECT
        request_id, id,
        generate_subscripts(string_split(sort_by, ','), 1) AS place,
        string_split(trim(unnest(string_split(lower(sort_by), ','))), ' ') AS words,
        to_json(matches) AS fields
    FROM matches
), term_ranks AS (
    SELECT request_id, id, place, if(words[-1] = 'desc', -1, 1) * rank() OVER (
        PARTITION BY request_id, place ORDER BY if(words[1] = 'id', id, 0), fields ->> words[1] NULLS FIRST
    ) AS term_rank
    FROM terms
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY ranks, id) AS position
    FROM matches
    JOIN (SELECT request_id, id, list(term_rank ORDER BY place) AS ranks FROM term_ranks GROUP BY ALL)
        USING (request_id, id)
)
SELECT
    calls.request_id, position,
    (SELECT count(*) FROM matches WHERE matches.request_id = calls.request_id) AS total_records,
    id AS contract_id, umr_rc_cc_sn, reserve_status, numbered.claim_status
FROM calls
LEFT JOIN numbered ON numbered.request_id = calls.request_id AND (position - 1) // page_size + 1 = page_no
