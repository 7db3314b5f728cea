SELECT
    umr_risk_cat_section AS contract_key, reporting_period_end_date,
    min(unique_market_reference_umr) AS umr, min(umr_risk_section) AS section_key, count(*) AS claim_rows
FROM claims
WHERE umr_risk_cat_section IN (SELECT umr_rc_cc_sn FROM contracts WHERE bdx_status IS NOT NULL)
GROUP BY ALL
