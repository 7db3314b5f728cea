WITH own AS (
    SELECT * FROM all_links WHERE party_role = 'TPA' AND principal IN ('quorvane', 'delmirrow')
), kept AS (
    SELECT *
    FROM keyed_claims
    WHERE modified_on::DATE BETWEEN '2024-01-01' AND '2024-06-30' AND umr_risk_cat_section IN (
        SELECT umr_rc_cc_sn FROM contracts
        WHERE bdx_status IS NOT NULL AND umr_rc_sn IN (SELECT section_key FROM own WHERE lead_backed)
    )
)
SELECT 'Unique_Market_Reference_UMR' AS field, umr AS field_name FROM kept
UNION SELECT 'Reporting_Period_End_Date', period::VARCHAR FROM kept
UNION SELECT 'TPA', min(party_name) FROM own WHERE party_name IS NOT NULL GROUP BY parent_name
UNION SELECT party_role, parent_name
FROM all_links
WHERE party_role <> 'TPA' AND party_exists AND section_key IN (SELECT umr_risk_section FROM kept)
