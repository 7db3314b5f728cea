WITH scope AS (
    SELECT computed_section_key FROM all_links
    WHERE party_role = 'Underwriter' AND principal = 'tavrenne' AND is_alias
    INTERSECT
    SELECT section_key FROM principal_sections WHERE principal = 'tavrenne' AND has_follow
), filed AS (
    SELECT
        *,
        coverholder AS export_key,
        coalesce(nullif(coverholder, 'None'), '') AS group_folder,
        replace(coalesce(export_key, '0'), '_', '-') || '-(' || period_folder || ')' AS file_name
    FROM claim_parties
    WHERE umr_risk_cat_section IN (
        SELECT umr_rc_cc_sn FROM contracts WHERE bdx_status IS NOT NULL AND umr_rc_sn IN (FROM scope)
    )
    AND lower(rtrim(underwriter, ' ')) IN (
        SELECT folded_name FROM all_parties WHERE party_role = 'Underwriter' AND principal = 'tavrenne' AND is_alias
    )
), totals AS (
    SELECT
        export_key,
        sum(amount) FILTER (month_start = (SELECT max(month_start) FROM filed)) AS this_month,
        sum(amount) FILTER (month_start < (SELECT max(month_start) FROM filed)) AS earlier
    FROM (SELECT DISTINCT export_key, bdx_key FROM filed) AS wanted
    JOIN keyed_billing AS billed ON billed.bdx_key = wanted.bdx_key
    GROUP BY export_key
)
SELECT DISTINCT
    dense_rank() OVER (ORDER BY file_name NULLS FIRST) AS file_number,
    period_folder, group_folder, file_name, coverholder_name, tpa_name, unique_market_reference_umr,
    reporting_period_end_date, settlement_currency, claim_reference, claim_status, total_incurred, bdx_key,
    coalesce(this_month, 0) AS current_month_sum, coalesce(earlier, 0) AS previous_month_sum
FROM filed
LEFT JOIN totals USING (export_key)
WHERE period IS NOT NULL
