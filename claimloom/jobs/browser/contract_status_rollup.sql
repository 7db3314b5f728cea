SELECT
    bdx_key AS contract_key,
    array_to_string(list_sort(list(DISTINCT is_reserved::INTEGER)), ',') AS reserve_status,
    array_to_string(list_sort(list(DISTINCT is_open::INTEGER)), ',') AS claim_status
FROM keyed_claims
WHERE umr IS NOT NULL
GROUP BY bdx_key
