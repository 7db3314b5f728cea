WITH calls AS (
    SELECT * FROM judged_calls WHERE saved AND report = 'facets' AND bad_argument IS NULL
), picks AS (
    SELECT request_id, target, list(folded_item) AS names FROM call_selections WHERE saved GROUP BY ALL
), own AS (
    SELECT request_id, all_links.*, CASE
        WHEN party_role = 'TPA' THEN lead_backed
        WHEN party_role = 'Underwriter' AND lower(rtrim(coalesce(uw_option, 'lead'), ' ')) = 'lead' THEN is_lead
        WHEN party_role = 'Underwriter' AND lower(rtrim(uw_option, ' ')) = 'follow' THEN NOT is_lead
        ELSE true
    END AS grants_access
    FROM calls
    JOIN saved_callers USING (request_id)
    JOIN all_links USING (party_role, principal)
), allowed_keys AS (
    SELECT DISTINCT calls.request_id, umr_rc_cc_sn
    FROM calls
    JOIN contracts ON CASE status WHEN 'active' THEN bdx_status WHEN 'inactive' THEN NOT bdx_status ELSE true END
    LEFT JOIN picks ON picks.request_id = calls.request_id AND target = 'UMR'
    LEFT JOIN own ON own.request_id = calls.request_id AND section_key = umr_rc_sn
    WHERE bdx_status IS NOT NULL AND (caller_role = 'admin' OR grants_access)
        AND (names IS NULL OR list_contains(names, lower(rtrim(contracts.umr, ' '))))
), picked AS (
    SELECT request_id, party_role, section_key
    FROM picks
    JOIN all_links ON party_role = target AND list_contains(names, principal)
), dated AS (
    SELECT DISTINCT request_id, umr, period, umr_risk_section
    FROM calls
    JOIN allowed_keys USING (request_id)
    JOIN keyed_claims ON umr_risk_cat_section = umr_rc_cc_sn
    WHERE CASE filter_kind
        WHEN 'modified_range' THEN modified_on::DATE BETWEEN start_date AND end_date
        WHEN 'period_range' THEN period BETWEEN start_date AND end_date
        WHEN 'period_list' THEN list_contains(periods, period)
        ELSE true
    END
), kept AS (
    SELECT *
    FROM dated
    WHERE (SELECT count(DISTINCT party_role) FROM picked WHERE picked.request_id = dated.request_id) = (
        SELECT count(DISTINCT party_role) FROM picked
        WHERE picked.request_id = dated.request_id AND section_key = umr_risk_section
    )
)
SELECT request_id, 'Unique_Market_Reference_UMR' AS field, umr AS field_name FROM kept
UNION SELECT request_id, 'Reporting_Period_End_Date', period::VARCHAR FROM kept
UNION SELECT request_id, party_role, min(party_name)
FROM own
WHERE party_name IS NOT NULL
GROUP BY request_id, party_role, parent_name
UNION SELECT kept.request_id, party_role, parent_name
FROM kept
JOIN calls USING (request_id)
JOIN all_links ON section_key = umr_risk_section AND party_exists AND party_role <> caller_role
LEFT JOIN picks ON picks.request_id = kept.request_id AND target = party_role
WHERE names IS NULL OR list_contains(names, principal)
