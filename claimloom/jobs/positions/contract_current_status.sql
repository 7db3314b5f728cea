SELECT
    bdx_key AS contract_key, count(*) AS claim_count,
    count(*) FILTER (is_open) AS open_claims, count(*) FILTER (is_reserved) AS reserved_claims,
    coalesce(sum(reserve_indemnity), 0) + coalesce(sum(reserve_fees), 0) AS outstanding,
    coalesce(sum(total_incurred), 0) AS total_incurred, max(period) AS latest_period
FROM latest_claims
GROUP BY bdx_key
