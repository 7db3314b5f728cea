SELECT
    umr, currency AS settlement_currency,
    row_number() OVER (PARTITION BY umr, currency ORDER BY total_incurred DESC, claim_reference)::INTEGER AS position,
    claim_reference, reporting_period_end_date, total_incurred
FROM latest_claims
WHERE is_open AND total_incurred IS NOT NULL
QUALIFY position <= 10
