WITH matches AS (
    SELECT DISTINCT *, '1' AS reserve_status, '1' AS claim_status
    FROM contracts
    WHERE bdx_status AND fcp_status IS NOT NULL AND umr_rc_cc_sn IN (
        SELECT bdx_key
        FROM keyed_claims
        WHERE umr_risk_section IN (
            SELECT section_key FROM all_links WHERE party_role = 'TPA' AND principal = 'quorvane'
        )
        GROUP BY bdx_key
        HAVING bool_or(is_reserved) AND bool_or(is_open)
    )
)
SELECT count(*) OVER () AS total_records, row_number() OVER (ORDER BY umr NULLS FIRST, id) AS position, *
FROM matches
QUALIFY position <= 25
