WITH filed AS (
    SELECT
        *,
        cc AS export_key,
        coalesce(nullif(underwriter, 'None'), '') AS group_folder,
        replace(coalesce(export_key, '0'), '_', '-') || '-(' || period_folder || ')' AS file_name
    FROM claim_parties
    WHERE period IN ('2024-07-31', '2024-08-31', '2024-09-30') AND umr_risk_cat_section IN (
        SELECT umr_rc_cc_sn FROM contracts WHERE bdx_status IS NOT NULL AND umr_rc_sn IS NOT NULL
    )
), totals AS (
    SELECT
        export_key,
        sum(amount) FILTER (month_start = (SELECT max(month_start) FROM filed)) AS this_month,
        sum(amount) FILTER (month_start < (SELECT max(month_start) FROM filed)) AS earlier
    FROM (SELECT DISTINCT export_key, umr FROM filed) AS wanted
    JOIN keyed_billing AS billed ON billed.umr = wanted.umr AND cc = export_key
    GROUP BY export_key
)
SELECT DISTINCT
    dense_rank() OVER (ORDER BY file_name NULLS FIRST) AS file_number,
    period_folder, group_folder, file_name, coverholder_name, tpa_name, unique_market_reference_umr,
    reporting_period_end_date, settlement_currency, claim_reference, loss_description, date_of_loss_from,
    lloyds_cat_code, catastrophe_name, total_incurred, notes, bdx_key,
    coalesce(this_month, 0) AS current_month_sum, coalesce(earlier, 0) AS previous_month_sum
FROM filed
LEFT JOIN totals USING (export_key)
WHERE period IS NOT NULL
