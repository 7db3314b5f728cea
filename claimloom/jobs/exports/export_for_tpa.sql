WITH scope AS (
    SELECT computed_section_key FROM all_links
    WHERE party_role = 'TPA' AND principal = 'quorvane' AND is_alias AND lead_backed
), filed AS (
    SELECT
        *,
        umr || '_' || rc AS export_key,
        coalesce(nullif(coverholder, 'None'), '') AS group_folder,
        coverholder || '-' || replace(coalesce(export_key, '0'), '_', '-') || '-(' || period_folder || ')' AS file_name
    FROM claim_parties
    WHERE umr_risk_cat_section IN (
        SELECT umr_rc_cc_sn FROM contracts WHERE bdx_status AND umr_rc_sn IN (FROM scope)
    )
    AND lower(rtrim(tpa_name, ' ')) IN (
        SELECT folded_name FROM all_parties WHERE party_role = 'TPA' AND principal = 'quorvane' AND is_alias
    )
), totals AS (
    SELECT
        export_key,
        sum(amount) FILTER (month_start = (SELECT max(month_start) FROM filed)) AS this_month,
        sum(amount) FILTER (month_start < (SELECT max(month_start) FROM filed)) AS earlier
    FROM (SELECT DISTINCT export_key FROM filed) AS wanted
    JOIN keyed_billing AS billed ON umr || '_' || rc = export_key
    GROUP BY export_key
)
SELECT DISTINCT
    dense_rank() OVER (ORDER BY file_name NULLS FIRST) AS file_number,
    period_folder, group_folder, file_name, coverholder_name, tpa_name, unique_market_reference_umr,
    reporting_period_end_date, risk_code, claim_reference, claim_status, paid_this_month_fees, reserve_fees,
    paid_this_month_tpa_fees, claims_examiner, bdx_key,
    coalesce(this_month, 0) AS current_month_sum, coalesce(earlier, 0) AS previous_month_sum
FROM filed
LEFT JOIN totals USING (export_key)
WHERE period IS NOT NULL
