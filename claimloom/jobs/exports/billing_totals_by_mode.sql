WITH anchor AS (SELECT coalesce(max(month_start), DATE '2099-01-01') FROM keyed_claims)
SELECT
    export_by, folder, export_key,
    coalesce(sum(amount) FILTER (month_start = (FROM anchor)), 0) AS current_month_sum,
    coalesce(sum(amount) FILTER (month_start < (FROM anchor)), 0) AS previous_month_sum
FROM (SELECT DISTINCT export_by, folder, export_key, billing_match FROM claims_by_mode WHERE export_key IS NOT NULL)
LEFT JOIN billing_by_mode USING (export_by, billing_match)
GROUP BY export_by, folder, export_key
