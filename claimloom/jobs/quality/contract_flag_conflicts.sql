SELECT
    umr_rc_cc_sn AS contract_key,
    count(DISTINCT id) AS contract_ids,
    count(DISTINCT bdx_status) = 2 AS bdx_status_conflicts,
    count(DISTINCT fcp_status) = 2 AS fcp_status_conflicts,
    count(DISTINCT billing_status) = 2 AS billing_status_conflicts,
    (SELECT count(*) FROM claims WHERE umr_risk_cat_section = umr_rc_cc_sn) AS claim_rows
FROM contracts
WHERE umr_rc_cc_sn IS NOT NULL
GROUP BY umr_rc_cc_sn
HAVING bdx_status_conflicts OR fcp_status_conflicts OR billing_status_conflicts
