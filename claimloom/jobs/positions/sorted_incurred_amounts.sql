-- The amounts from which approx_incurred_quantiles picks.
SELECT rc AS risk_code, currency AS settlement_currency, list_sort(list(total_incurred)) AS amounts
FROM latest_claims
WHERE total_incurred IS NOT NULL
GROUP BY rc, currency
