WITH kept AS (
    SELECT umr, claim_reference, month_start, is_open
    FROM keyed_claims
    WHERE umr IS NOT NULL AND claim_reference IS NOT NULL AND period IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY umr, claim_reference, month_start ORDER BY period DESC, modified_on DESC NULLS LAST, id DESC
    ) = 1
), months AS (
    SELECT
        umr, claim_reference,
        unnest(generate_series(min(month_start), (SELECT max(month_start) FROM kept), INTERVAL 1 MONTH))::DATE AS month
    FROM kept
    GROUP BY umr, claim_reference
), states AS (
    SELECT
        umr, claim_reference, month, is_open IS NOT NULL AS is_listed,
        last_value(is_open IGNORE NULLS) OVER so_far AS now_open,
        lag(is_open IGNORE NULLS) OVER so_far AS was_open
    FROM months
    LEFT JOIN (SELECT *, month_start AS month FROM kept) AS listed USING (umr, claim_reference, month)
    WINDOW so_far AS (PARTITION BY umr, claim_reference ORDER BY month)
)
SELECT
    umr,
    month AS month_start,
    count(*) FILTER (was_open) AS open_before,
    count(*) FILTER (was_open IS NULL) AS new_claims,
    count(*) FILTER (now_open AND NOT was_open) AS reopened_claims,
    count(*) FILTER (NOT now_open AND was_open IS NOT FALSE) AS closed_claims,
    count(*) FILTER (now_open) AS open_after,
    count(*) FILTER (now_open AND NOT is_listed) AS unlisted_claims
FROM states
GROUP BY umr, month
