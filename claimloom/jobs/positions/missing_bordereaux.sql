WITH listings AS (
    SELECT umr, month_start, count(*) FILTER (is_open) AS open_rows
    FROM keyed_claims
    WHERE umr IS NOT NULL AND period IS NOT NULL
    GROUP BY ALL
), due AS (
    SELECT umr, unnest(
        generate_series(min(month_start), (SELECT max(month_start) FROM listings), INTERVAL 1 MONTH)
    )::DATE AS missing_month
    FROM listings
    WHERE umr IN (SELECT umr FROM contracts WHERE bdx_status)
    GROUP BY umr
)
SELECT due.umr, missing_month, month_start AS last_reported_month, open_rows
FROM due
ASOF JOIN listings ON listings.umr = due.umr AND missing_month >= month_start
WHERE missing_month <> month_start AND open_rows > 0
