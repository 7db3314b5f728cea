WITH choices AS (
    SELECT party_role, section_key, principal FROM principal_sections
    UNION SELECT unnest(['TPA', 'Coverholder', 'Underwriter']), section_key, NULL FROM principal_sections
)
SELECT
    tpa, coverholder, underwriter, count(DISTINCT section_key) AS section_count,
    count(DISTINCT unique_market_reference_umr) AS umr_count, count(*) AS claim_rows
FROM (SELECT section_key, principal AS tpa FROM choices WHERE party_role = 'TPA')
JOIN (SELECT section_key, principal AS coverholder FROM choices WHERE party_role = 'Coverholder') USING (section_key)
JOIN (SELECT section_key, principal AS underwriter FROM choices WHERE party_role = 'Underwriter') USING (section_key)
JOIN claims ON umr_risk_section = section_key
WHERE coalesce(tpa, coverholder, underwriter) IS NOT NULL
    AND umr_risk_cat_section IN (SELECT umr_rc_cc_sn FROM contracts WHERE bdx_status)
GROUP BY ALL
