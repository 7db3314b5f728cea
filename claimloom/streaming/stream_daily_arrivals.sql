SELECT
    modified_on::DATE AS arrival_date, broker, count(*) AS claim_rows,
    count(*) FILTER (modified_on::DATE - period > 30) AS late_rows,
    max(modified_on::DATE - period)::INTEGER AS max_lag_days
FROM keyed_claims
WHERE modified_on IS NOT NULL
GROUP BY ALL
