WITH filed AS (
    SELECT
        *,
        bdx_key AS export_key,
        coalesce(nullif(tpa, 'None'), '') AS group_folder,
        coverholder || '-' || replace(coalesce(export_key, '0'), '_', '-') || '-(' || period_folder || ')' AS file_name
    FROM claim_parties
    WHERE umr_risk_cat_section IN (
        SELECT umr_rc_cc_sn FROM contracts WHERE bdx_status IS NOT NULL AND umr_rc_sn IS NOT NULL
    )
), totals AS (
    SELECT
        export_key,
        sum(amount) FILTER (month_start = (SELECT max(month_start) FROM filed)) AS this_month,
        sum(amount) FILTER (month_start < (SELECT max(month_start) FROM filed)) AS earlier
    FROM (SELECT DISTINCT export_key FROM filed) AS wanted
    JOIN keyed_billing AS billed ON billed.bdx_key = export_key
    GROUP BY export_key
)
SELECT DISTINCT
    dense_rank() OVER (ORDER BY file_name NULLS FIRST) AS file_number,
    period_folder, group_folder, file_name, coverholder_name, tpa_name, agreement, unique_market_reference_umr,
    binder_contract_inception, binder_contract_expiry, reporting_period_end_date, class_of_business, risk_code,
    section_no, original_currency, settlement_currency, rate_of_exchange, certificate_reference, claim_reference,
    insured_full_name, insured_state, insured_country, location_of_risk_state, location_of_risk_county,
    risk_inception_date, risk_expiry_date, period_of_cover, loss_state, location_of_loss_country, cause_of_loss,
    loss_description, date_of_loss_from, date_claim_made, claim_status, refer_to_underwriters, denial,
    litigation_status, claimant_name, loss_county, state_of_filing, pcs_code, medicare_united_states_bodily_injury,
    medicare_eligibility_check_performed, medicare_outcome_of_eligibility_status_check, medicare_conditional_payments,
    medicare_msp_compliance_services, paid_this_month_indemnity, paid_this_month_fees, previously_paid_indemnity,
    previously_paid_fees, reserve_indemnity, reserve_fees, change_this_month_indemnity, change_this_month_fees,
    total_incurred_indemnity, total_incurred_fees, coverholder_pin, reporting_period_start_date, type_of_insurance,
    policy_or_group_ref, insured_address, insured_postcode_zip_code_or_similar, location_of_risk_location_id,
    location_of_risk_address, location_of_risk_postcode_zip_code_or_similar, deductible_amount, deductible_basis,
    sums_insured_amount, location_of_loss_address, location_of_loss_postcode_zip_code_or_similar, date_closed,
    lloyds_cat_code, catastrophe_name, paid_this_month_expenses, paid_this_month_attorney_coverage_fees,
    paid_this_month_adjusters_fees, paid_this_month_defence_fees, paid_this_month_tpa_fees,
    paid_this_month_bank_charges, previously_paid_expenses, previously_paid_attorney_coverage_fees,
    previously_paid_adjusters_fees, previously_paid_defence_fees, previously_paid_tpa_fees,
    previously_paid_bank_charges, reserve_expenses, reserve_attorney_coverage_fees, reserve_adjusters_fees,
    reserve_defence_fees, reserve_tpa_fees, reclosed_date, net_recovery, total_incurred, expert_role, expert_firm,
    expert_reference_no, expert_address, expert_state, expert_postcode_zip_code_or_similar, expert_country, notes,
    date_claim_opened, ex_gratia_payment, claim_first_notification_acknowledgement_date, date_first_reserve_established,
    date_coverage_confirmed, diary_date, peer_review_date, date_claim_amount_agreed, date_claims_paid,
    date_of_subrogation, date_reopened, date_claim_denied, reason_for_denial, date_claim_withdrawn, amount_claimed,
    severity_of_loss, other_disbursements, initial_reserve_value, date_of_last_correspondence_sent,
    date_of_last_correspondence_received, claims_examiner, premises_number, building_number, class_code,
    subrogation_recovered_this_month, subrogation_previously_recovered, total_subrogation_recovered,
    salvage_recovered_this_month, salvage_previously_recovered, total_salvage_recovered,
    deductible_recovered_this_month, deductible_previously_recovered, total_deductible_recovered,
    gross_recovery_received_this_month, gross_recovery_previously_received, gross_recovery_total,
    recovery_fees_paid_this_month, recovery_fees_paid_previously_paid, recovery_fees_total, driver_age, cargo_hauled,
    reefer_claim, reefer_age, cargo_total_insured_value, vehicle_unit_age, vehicles_total_insured_value,
    towing_storage_fees, trailer_interchange, non_owned_trailer, mtc_peril, fault, distance, year_of_account, bdx_key,
    coalesce(this_month, 0) AS current_month_sum, coalesce(earlier, 0) AS previous_month_sum
FROM filed
LEFT JOIN totals USING (export_key)
WHERE period IS NOT NULL
