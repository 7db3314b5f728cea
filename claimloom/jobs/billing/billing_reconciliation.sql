WITH reported AS (
    SELECT bdx_key, month_start, count(*) AS row_count FROM keyed_claims GROUP BY ALL
), billed AS (
    SELECT bdx_key, month_start, count(*) AS row_count, sum(amount) AS amount FROM keyed_billing GROUP BY ALL
)
SELECT
    bdx_key, month_start,
    coalesce(reported.row_count, 0) AS claim_rows,
    coalesce(billed.row_count, 0) AS transactions,
    coalesce(amount, 0) AS billed_amount,
    CASE WHEN transactions = 0 THEN 'unbilled' WHEN claim_rows = 0 THEN 'unreported' ELSE 'matched' END AS outcome,
    (SELECT bool_or(billing_status IS TRUE) FROM contracts WHERE umr_rc_cc_sn = bdx_key) AS billable
FROM reported
FULL JOIN billed USING (bdx_key, month_start)
WHERE bdx_key IS NOT NULL AND month_start IS NOT NULL
