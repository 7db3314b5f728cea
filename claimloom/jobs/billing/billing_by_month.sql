WITH months AS (
    SELECT bdx_key, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM keyed_billing
    GROUP BY bdx_key
)
SELECT
    bdx_key, months.month_start,
    count(*) FILTER (billed.month_start = months.month_start) AS transactions,
    coalesce(sum(amount) FILTER (billed.month_start = months.month_start), 0) AS current_month_sum,
    coalesce(sum(amount) FILTER (billed.month_start < months.month_start), 0) AS previous_month_sum
FROM months
JOIN keyed_billing AS billed USING (bdx_key)
GROUP BY ALL
