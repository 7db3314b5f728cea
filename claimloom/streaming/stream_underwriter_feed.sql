SELECT DISTINCT principal AS underwriter, umr, claim_reference, reporting_period_end_date, claim_status, total_incurred
FROM keyed_claims
JOIN principal_sections AS granted ON granted.section_key = umr_risk_section AND has_lead
WHERE umr IS NOT NULL AND claim_reference IS NOT NULL AND period IS NOT NULL
    AND umr_risk_cat_section IN (SELECT umr_rc_cc_sn FROM contracts WHERE bdx_status)
