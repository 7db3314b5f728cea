WITH filed AS (
    SELECT
        *,
        coverholder || '-' || replace(coalesce(umr, '0'), '_', '-') || '-(' || period_folder || ')' AS file_name,
        row(
            coverholder_name, tpa_name, settlement_currency, claim_status,
            paid_this_month_indemnity, paid_this_month_fees, bdx_key
        ) AS exported
    FROM claim_parties
    WHERE period IS NOT NULL AND umr_risk_cat_section IN (
        SELECT umr_rc_cc_sn FROM contracts WHERE bdx_status IS NOT NULL AND umr_rc_sn IS NOT NULL
    )
), valued AS (
    SELECT
        *,
        dense_rank() OVER (ORDER BY file_name NULLS FIRST) AS file_number,
        CASE WHEN umr IS NOT NULL AND claim_reference IS NOT NULL AND row_number() OVER (
            PARTITION BY period, umr, coverholder, exported, claim_reference
            ORDER BY modified_on DESC NULLS LAST, id DESC
        ) = 1 THEN coalesce(total_incurred, 0) END AS worth
    FROM filed
), judged AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY period, umr, coverholder, exported ORDER BY worth DESC NULLS LAST) AS place
    FROM valued
)
SELECT
    period AS reporting_period_end_date, umr, coverholder, currency AS settlement_currency, file_name, file_number,
    count(DISTINCT id) AS claim_rows,
    count(*) AS staged_rows,
    count(*) FILTER (place = 1) AS exported_rows,
    count(worth) FILTER (place > 1) AS hidden_claims,
    coalesce(sum(worth) FILTER (place > 1), 0) AS hidden_incurred
FROM judged
GROUP BY period, umr, coverholder, currency, file_name, file_number
