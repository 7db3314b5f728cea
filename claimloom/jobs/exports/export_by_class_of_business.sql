WITH taken AS (
    SELECT *, if(trim(umr_risk_cat_section, ' ') <> '', umr_risk_cat_section, '0') AS judged_key
    FROM claim_parties
    WHERE umr_risk_cat_section IN (
        SELECT umr_rc_cc_sn FROM contracts WHERE bdx_status IS NOT NULL AND umr_rc_sn IS NOT NULL
    )
), filed AS (
    SELECT
        *,
        umr || '_' || cc AS export_key,
        coalesce(nullif(class_of_business, 'None'), '') AS group_folder,
        coverholder || '-' || replace(coalesce(export_key, '0'), '_', '-') || '-(' || period_folder || ')' AS file_name
    FROM taken
    WHERE period IS NOT NULL AND judged_key IN (
        SELECT judged_key
        FROM taken
        JOIN integrity_results ON data_row_id = id
        GROUP BY umr_risk_cat_section, judged_key
        HAVING NOT bool_or(critical_error_flag IS TRUE)
    )
), totals AS (
    SELECT
        umr || '_' || cc AS export_key,
        sum(amount) FILTER (month_start = (SELECT max(month_start) FROM filed)) AS this_month,
        sum(amount) FILTER (month_start < (SELECT max(month_start) FROM filed)) AS earlier
    FROM keyed_billing
    GROUP BY export_key
)
SELECT DISTINCT
    dense_rank() OVER (ORDER BY file_name NULLS FIRST) AS file_number,
    period_folder, group_folder, file_name, coverholder_name, tpa_name, unique_market_reference_umr,
    reporting_period_end_date, class_of_business, settlement_currency, claim_reference, cause_of_loss, claim_status,
    lloyds_cat_code, total_incurred, bdx_key,
    coalesce(this_month, 0) AS current_month_sum, coalesce(earlier, 0) AS previous_month_sum
FROM filed
LEFT JOIN totals USING (export_key)
