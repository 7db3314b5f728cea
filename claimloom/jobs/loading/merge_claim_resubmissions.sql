SELECT
    umr, claim_reference, reporting_period_end_date, id, modified_on, claim_status, reserve_indemnity, total_incurred
FROM keyed_claims
WHERE umr IS NOT NULL AND claim_reference IS NOT NULL AND period IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY umr, claim_reference, period ORDER BY modified_on DESC NULLS LAST, id DESC) = 1
