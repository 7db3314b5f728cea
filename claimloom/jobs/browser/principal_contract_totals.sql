WITH seen AS (
    SELECT
        party_role, principal, contracts.id, bdx_status,
        if(bool_or(is_reserved), '1', '0') AS reserve_status, if(bool_or(is_open), '1', '0') AS claim_status
    FROM principal_sections AS granted
    JOIN keyed_claims ON umr_risk_section = granted.section_key
    JOIN contracts ON umr_rc_cc_sn = bdx_key
    WHERE bdx_status IS NOT NULL AND fcp_status IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (id), count(*) AS total_records FROM seen GROUP BY ALL
