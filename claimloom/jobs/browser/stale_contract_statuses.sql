SELECT
    contract_key, reserve_status <> '0' AS ever_reserved, shown.claim_status <> '0' AS ever_open,
    bool_or(is_reserved) AS now_reserved, bool_or(is_open) AS now_open
FROM contract_status_rollup AS shown
JOIN latest_claims ON bdx_key = contract_key
GROUP BY contract_key, ever_reserved, ever_open
HAVING ever_reserved AND NOT now_reserved OR ever_open AND NOT now_open
