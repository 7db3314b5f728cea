WITH reports AS (
    SELECT *
    FROM keyed_claims
    WHERE umr IS NOT NULL AND claim_reference IS NOT NULL AND period IS NOT NULL AND total_incurred IS NOT NULL
), months AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS as_of FROM reports
), positions AS (
    SELECT year_of_account, rc, currency, as_of, total_incurred
    FROM reports
    JOIN months ON month_start <= as_of
    QUALIFY row_number() OVER (
        PARTITION BY umr, claim_reference, as_of ORDER BY period DESC, modified_on DESC NULLS LAST, id DESC
    ) = 1
)
SELECT
    year_of_account, rc AS risk_code, currency AS settlement_currency, as_of AS month_start,
    count(*) AS claim_count, sum(total_incurred) AS total_incurred
FROM positions
GROUP BY ALL
