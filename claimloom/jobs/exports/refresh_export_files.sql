-- Rows are only ever added, so a file differs exactly if it has gained some.
WITH earlier AS (
    SELECT DISTINCT
        period_folder,
        coverholder || '-' || replace(coalesce(umr, '0'), '_', '-') || '-(' || period_folder || ')' AS file_name,
        coverholder_name, tpa_name, umr, risk_code, section_no, settlement_currency, claim_reference, claim_status,
        paid_this_month_indemnity, reserve_indemnity, total_incurred, bdx_key
    FROM claim_parties
    WHERE period IS NOT NULL AND (modified_on IS NULL OR modified_on < '2025-02-01') AND umr_risk_cat_section IN (
        SELECT umr_rc_cc_sn FROM contracts WHERE bdx_status IS NOT NULL AND umr_rc_sn IS NOT NULL
    )
), files AS (
    SELECT
        period_folder, file_name, count(*) - count(file_number) AS rows_before, count(file_number) AS rows_after,
        max(file_number) AS file_number
    FROM (FROM earlier UNION ALL BY NAME FROM export_by_umr)
    GROUP BY ALL
)
SELECT period_folder, file_name, if(rows_before = 0, 'added', 'changed') AS change, rows_before, rows_after, file_number
FROM files
WHERE rows_before <> rows_after
