SELECT
    contract_id, umr_rc_cc_sn,
    if(bool_or(is_reserved), '1', '0') AS reserve_status, if(bool_or(is_open), '1', '0') AS claim_status,
    count(*) AS claim_rows, max(modified_on) AS last_modified
FROM (SELECT DISTINCT id AS contract_id, umr_rc_cc_sn FROM contracts)
JOIN keyed_claims ON bdx_key = umr_rc_cc_sn
GROUP BY ALL
