WITH current_rows AS (
    SELECT * FROM claim_parties WHERE id IN (SELECT id FROM merge_claim_resubmissions)
), listed AS (
    SELECT DISTINCT umr, true AS offered
    FROM current_rows
    WHERE umr_risk_cat_section IN (SELECT umr_rc_cc_sn FROM contracts WHERE bdx_status IS NOT NULL)
), browsed AS (
    SELECT umr, count(*) AS contracts, count(*) FILTER (any_reserved) AS reserved, count(*) FILTER (any_open) AS opened
    FROM (SELECT DISTINCT * FROM contracts WHERE bdx_status IS NOT NULL AND fcp_status IS NOT NULL) AS shown
    JOIN (
        SELECT bdx_key, bool_or(is_reserved) AS any_reserved, bool_or(is_open) AS any_open
        FROM current_rows
        GROUP BY bdx_key
    ) AS statuses ON bdx_key = umr_rc_cc_sn
    GROUP BY umr
), exported AS (
    SELECT DISTINCT
        umr, period, month_start, coverholder, bdx_key, coverholder_name, tpa_name, risk_code, section_no,
        settlement_currency, claim_reference, claim_status, paid_this_month_indemnity, reserve_indemnity, total_incurred
    FROM current_rows
    WHERE umr_risk_cat_section IN (
        SELECT umr_rc_cc_sn FROM contracts WHERE bdx_status IS NOT NULL AND umr_rc_sn IS NOT NULL
    )
), totals AS (
    SELECT
        umr,
        sum(amount) FILTER (month_start = (SELECT max(month_start) FROM exported)) AS this_month,
        sum(amount) FILTER (month_start < (SELECT max(month_start) FROM exported)) AS earlier
    FROM keyed_billing
    GROUP BY umr
), filed AS (
    SELECT
        umr, count(*) AS exported_rows, count(DISTINCT row(period, coverholder)) AS files,
        coalesce(sum(paid_this_month_indemnity), 0) AS paid_indemnity,
        coalesce(max(this_month), 0) AS current_month_sum, coalesce(max(earlier), 0) AS previous_month_sum
    FROM exported
    LEFT JOIN totals USING (umr)
    GROUP BY umr
)
SELECT
    umr, offered IS TRUE AS offered, coalesce(contracts, 0) AS contract_count,
    coalesce(reserved, 0) AS reserved_contracts, coalesce(opened, 0) AS open_contracts,
    coalesce(exported_rows, 0) AS export_rows, coalesce(files, 0) AS file_count,
    paid_indemnity, current_month_sum, previous_month_sum
FROM listed
FULL JOIN browsed USING (umr)
FULL JOIN filed USING (umr)
WHERE umr IS NOT NULL
