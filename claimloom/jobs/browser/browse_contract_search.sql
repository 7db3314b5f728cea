WITH matches AS (
    SELECT DISTINCT contracts.*, right(reserve_status, 1) AS reserve_status, right(claim_status, 1) AS claim_status
    FROM contracts
    JOIN contract_status_rollup ON contract_key = umr_rc_cc_sn
    WHERE bdx_status IS NOT NULL AND fcp_status IS NOT NULL
        AND concat_ws(' ', umr, risk_code, section_no, cat_code) ILIKE '%gl%'
)
SELECT count(*) OVER () AS total_records, row_number() OVER (ORDER BY modified_on DESC NULLS LAST, id) AS position, *
FROM matches
QUALIFY position BETWEEN 11 AND 20
