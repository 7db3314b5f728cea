SELECT
    section_key,
    (SELECT count(DISTINCT rls_tpa_id) FROM tpa_links WHERE umr_risk_section = section_key) AS tpa_count,
    (SELECT count(DISTINCT rls_coverholder_id) FROM coverholder_links WHERE umr_risk_section = section_key)
        AS coverholder_count,
    (SELECT count(DISTINCT rls_underwriter_id) FROM underwriter_links WHERE umr_risk_section = section_key AND is_lead)
        AS lead_count,
    (
        SELECT count(DISTINCT rls_underwriter_id) FROM underwriter_links
        WHERE umr_risk_section = section_key AND NOT is_lead
    ) AS follow_count,
    (SELECT count(*) FROM claims WHERE umr_risk_section = section_key) AS claim_rows
FROM (SELECT DISTINCT umr_rc_sn AS section_key FROM contracts WHERE umr_rc_sn IS NOT NULL)
WHERE tpa_count = 0 OR coverholder_count = 0 OR lead_count <> 1
