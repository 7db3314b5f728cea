WITH RECURSIVE numbered AS (
    SELECT *, min(id) OVER (PARTITION BY umr, claim_reference) AS claim
    FROM keyed_claims
    WHERE umr IS NOT NULL AND claim_reference IS NOT NULL
), marks AS (
    SELECT DISTINCT
        claim, date_of_loss_from, unnest(['certificate', 'claimant']) AS kind,
        nullif(lower(rtrim(unnest([certificate_reference, claimant_name]), ' ')), '') AS mark
    FROM numbered
), ties AS (
    SELECT DISTINCT one.claim, other.claim AS tied
    FROM marks AS one
    JOIN marks AS other USING (date_of_loss_from, kind, mark)
), reachable AS (
    SELECT DISTINCT umr, claim_reference, claim FROM numbered
    UNION
    SELECT umr, claim_reference, tied FROM reachable JOIN ties USING (claim)
)
SELECT umr, claim_reference, min(claim) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY ALL
