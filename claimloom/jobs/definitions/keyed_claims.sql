-- Claims rows with their normalized codes, computed keys and flags.
SELECT
    *,
    unique_market_reference_umr AS umr,
    reporting_period_end_date AS period,
    date_trunc('month', period)::DATE AS month_start,
    'RptDate-' || period AS period_folder,
    if(trim(risk_code, ' ') <> '', risk_code, '0') AS rc,
    if(trim(lloyds_cat_code, ' ') <> '', lloyds_cat_code, '0') AS cc,
    if(trim(section_no, ' ') <> '', section_no, '0') AS sn,
    if(trim(settlement_currency, ' ') <> '', settlement_currency, '0') AS currency,
    umr || '_' || rc || '_' || sn AS section_key,
    umr || '_' || rc || '_' || cc || '_' || sn || '_' || currency || '_' || coalesce(year_of_account, 0) AS bdx_key,
    left(umr, 5) AS broker,
    coalesce(
        lower(rtrim(claim_status, ' ')) NOT IN ('c', 'cl', 'clre', 'closed', 're-closed', 'withdrawn', 'denied'), true
    ) AS is_open,
    [
        reserve_indemnity, reserve_fees, reserve_expenses,
        reserve_attorney_coverage_fees, reserve_adjusters_fees, reserve_tpa_fees
    ] IS DISTINCT FROM [0, 0, 0, 0, 0, 0] AS is_reserved
FROM claims
