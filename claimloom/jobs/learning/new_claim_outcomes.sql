-- The claims that predict_closing_incurred predicts, with their real final cost and their first estimate.
WITH reports AS (
    SELECT *, lower(rtrim(claim_status, ' ')) IN ('c', 'cl', 'clre', 'closed', 're-closed') IS TRUE AS is_settled
    FROM keyed_claims
    WHERE umr IS NOT NULL AND claim_reference IS NOT NULL AND period IS NOT NULL AND total_incurred IS NOT NULL
)
SELECT
    umr, claim_reference,
    last_value(if(is_settled, total_incurred, NULL)) OVER history AS closing_incurred,
    total_incurred AS first_incurred
FROM reports
WINDOW history AS (
    PARTITION BY umr, claim_reference ORDER BY period, modified_on NULLS FIRST, id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY row_number() OVER history = 1 AND NOT is_settled AND period >= '2024-07-01'
