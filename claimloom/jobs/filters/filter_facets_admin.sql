WITH picked AS (
    SELECT * FROM all_links
    WHERE party_role = 'TPA' AND principal IN ('quorvane', 'delmirrow')
        OR party_role = 'Underwriter' AND principal = 'tavrenne'
), kept AS (
    SELECT *
    FROM keyed_claims
    WHERE umr_risk_cat_section IN (SELECT umr_rc_cc_sn FROM contracts WHERE bdx_status)
        AND (SELECT count(DISTINCT party_role) FROM picked WHERE picked.section_key = umr_risk_section)
            = (SELECT count(DISTINCT party_role) FROM picked)
)
SELECT 'Unique_Market_Reference_UMR' AS field, umr AS field_name FROM kept
UNION SELECT 'Reporting_Period_End_Date', period::VARCHAR FROM kept
UNION SELECT party_role, parent_name
FROM (FROM picked UNION ALL FROM all_links WHERE party_role = 'Coverholder' AND party_exists)
WHERE section_key IN (SELECT umr_risk_section FROM kept)
