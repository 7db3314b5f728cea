-- Each claim's latest row.
SELECT *
FROM keyed_claims
WHERE umr IS NOT NULL AND claim_reference IS NOT NULL AND period IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY umr, claim_reference ORDER BY period DESC, modified_on DESC NULLS LAST, id DESC
) = 1
