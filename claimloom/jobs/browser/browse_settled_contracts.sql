WITH matches AS (
    SELECT DISTINCT contracts.*, reserve_status, claim_status
    FROM contracts
    JOIN contract_status_rollup ON contract_key = umr_rc_cc_sn
    WHERE bdx_status IS NOT NULL AND fcp_status IS NOT NULL AND reserve_status = '0' AND claim_status = '0'
), numbered AS (
    SELECT row_number() OVER (ORDER BY created_on NULLS FIRST, id) AS position, * FROM matches
)
SELECT count(*) OVER () AS total_records, (position - 1) // 50 + 1 AS page_no, * FROM numbered
