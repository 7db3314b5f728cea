SELECT id, umr_risk_cat_section AS stored_key, reporting_period_end_date, CASE
    WHEN umr_risk_cat_section IS NULL THEN 'no_stored_key'
    WHEN count(umr_rc_cc_sn) = 0 THEN 'unknown_contract'
    WHEN count(bdx_status) = 0 THEN 'no_status'
    WHEN count(umr_rc_sn) FILTER (bdx_status IS NOT NULL) = 0 THEN 'no_section'
    WHEN reporting_period_end_date IS NULL THEN 'no_period'
END AS reason
FROM claims
LEFT JOIN (SELECT umr_rc_cc_sn, bdx_status, umr_rc_sn FROM contracts) ON umr_rc_cc_sn = umr_risk_cat_section
GROUP BY id, umr_risk_cat_section, reporting_period_end_date
HAVING reason IS NOT NULL
