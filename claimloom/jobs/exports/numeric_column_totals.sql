WITH amounts AS (
    SELECT
        bdx_key, reporting_period_end_date, rate_of_exchange, paid_this_month_indemnity, paid_this_month_fees,
        previously_paid_indemnity, previously_paid_fees, reserve_indemnity, reserve_fees, change_this_month_indemnity,
        change_this_month_fees, total_incurred_indemnity, total_incurred_fees, deductible_amount, sums_insured_amount,
        paid_this_month_expenses, paid_this_month_attorney_coverage_fees, paid_this_month_adjusters_fees,
        paid_this_month_defence_fees, paid_this_month_tpa_fees, paid_this_month_bank_charges, previously_paid_expenses,
        previously_paid_attorney_coverage_fees, previously_paid_adjusters_fees, previously_paid_defence_fees,
        previously_paid_tpa_fees, previously_paid_bank_charges, reserve_expenses, reserve_attorney_coverage_fees,
        reserve_adjusters_fees, reserve_defence_fees, reserve_tpa_fees, net_recovery, total_incurred, amount_claimed,
        other_disbursements, initial_reserve_value, subrogation_recovered_this_month, subrogation_previously_recovered,
        total_subrogation_recovered, salvage_recovered_this_month, salvage_previously_recovered,
        total_salvage_recovered, deductible_recovered_this_month, deductible_previously_recovered,
        total_deductible_recovered, gross_recovery_received_this_month, gross_recovery_previously_received,
        gross_recovery_total, recovery_fees_paid_this_month, recovery_fees_paid_previously_paid, recovery_fees_total,
        cargo_total_insured_value, vehicles_total_insured_value, towing_storage_fees
    FROM keyed_claims
)
SELECT
    bdx_key, reporting_period_end_date, count(*) AS claim_rows,
    sum(COLUMNS(* EXCLUDE (bdx_key, reporting_period_end_date))) AS '\0_current_month_sum'
FROM amounts
GROUP BY bdx_key, reporting_period_end_date
