"""Catalogue of the claim listing columns that callers can request."""

from collections.abc import Iterable

from claimloom.functions.text import fold_value

TEXT = "string"
DATE = "date"
INTEGER = "int"
MONEY = "decimal(18,2)"
RATE = "decimal(18,6)"

# All claim listing columns and their data types, in export order.
CATALOGUE = {
    "coverholder_name": TEXT,
    "tpa_name": TEXT,
    "agreement": TEXT,
    "unique_market_reference_umr": TEXT,
    "binder_contract_inception": DATE,
    "binder_contract_expiry": DATE,
    "reporting_period_end_date": DATE,
    "class_of_business": TEXT,
    "risk_code": TEXT,
    "section_no": TEXT,
    "original_currency": TEXT,
    "settlement_currency": TEXT,
    "rate_of_exchange": RATE,
    "certificate_reference": TEXT,
    "claim_reference": TEXT,
    "insured_full_name": TEXT,
    "insured_state": TEXT,
    "insured_country": TEXT,
    "location_of_risk_state": TEXT,
    "location_of_risk_county": TEXT,
    "risk_inception_date": DATE,
    "risk_expiry_date": DATE,
    "period_of_cover": TEXT,
    "loss_state": TEXT,
    "location_of_loss_country": TEXT,
    "cause_of_loss": TEXT,
    "loss_description": TEXT,
    "date_of_loss_from": DATE,
    "date_of_loss_to": DATE,
    "date_claim_made": DATE,
    "claim_status": TEXT,
    "refer_to_underwriters": TEXT,
    "denial": TEXT,
    "litigation_status": TEXT,
    "claimant_name": TEXT,
    "loss_county": TEXT,
    "state_of_filing": TEXT,
    "pcs_code": TEXT,
    "medicare_united_states_bodily_injury": TEXT,
    "medicare_eligibility_check_performed": TEXT,
    "medicare_outcome_of_eligibility_status_check": TEXT,
    "medicare_conditional_payments": TEXT,
    "medicare_msp_compliance_services": TEXT,
    "paid_this_month_indemnity": MONEY,
    "paid_this_month_fees": MONEY,
    "previously_paid_indemnity": MONEY,
    "previously_paid_fees": MONEY,
    "reserve_indemnity": MONEY,
    "reserve_fees": MONEY,
    "change_this_month_indemnity": MONEY,
    "change_this_month_fees": MONEY,
    "total_incurred_indemnity": MONEY,
    "total_incurred_fees": MONEY,
    "coverholder_pin": TEXT,
    "reporting_period_start_date": DATE,
    "type_of_insurance": TEXT,
    "policy_or_group_ref": TEXT,
    "insured_address": TEXT,
    "insured_postcode_zip_code_or_similar": TEXT,
    "location_of_risk_location_id": TEXT,
    "location_of_risk_address": TEXT,
    "location_of_risk_postcode_zip_code_or_similar": TEXT,
    "deductible_amount": MONEY,
    "deductible_basis": TEXT,
    "sums_insured_amount": MONEY,
    "location_of_loss_address": TEXT,
    "location_of_loss_postcode_zip_code_or_similar": TEXT,
    "date_closed": DATE,
    "lloyds_cat_code": TEXT,
    "catastrophe_name": TEXT,
    "paid_this_month_expenses": MONEY,
    "paid_this_month_attorney_coverage_fees": MONEY,
    "paid_this_month_adjusters_fees": MONEY,
    "paid_this_month_defence_fees": MONEY,
    "paid_this_month_tpa_fees": MONEY,
    "paid_this_month_bank_charges": MONEY,
    "previously_paid_expenses": MONEY,
    "previously_paid_attorney_coverage_fees": MONEY,
    "previously_paid_adjusters_fees": MONEY,
    "previously_paid_defence_fees": MONEY,
    "previously_paid_tpa_fees": MONEY,
    "previously_paid_bank_charges": MONEY,
    "reserve_expenses": MONEY,
    "reserve_attorney_coverage_fees": MONEY,
    "reserve_adjusters_fees": MONEY,
    "reserve_defence_fees": MONEY,
    "reserve_tpa_fees": MONEY,
    "reclosed_date": DATE,
    "net_recovery": MONEY,
    "total_incurred": MONEY,
    "reg_no_of_vehicle_etc": TEXT,
    "ceded_reinsurance": TEXT,
    "medical_plan": TEXT,
    "patient_name": TEXT,
    "treatment_type": TEXT,
    "country_of_treatment": TEXT,
    "date_of_treatment": DATE,
    "expert_role": TEXT,
    "expert_firm": TEXT,
    "expert_reference_no": TEXT,
    "expert_address": TEXT,
    "expert_state": TEXT,
    "expert_postcode_zip_code_or_similar": TEXT,
    "expert_country": TEXT,
    "notes": TEXT,
    "date_claim_opened": DATE,
    "ex_gratia_payment": TEXT,
    "claim_first_notification_acknowledgement_date": DATE,
    "date_first_reserve_established": DATE,
    "date_coverage_confirmed": DATE,
    "diary_date": DATE,
    "peer_review_date": DATE,
    "date_claim_amount_agreed": DATE,
    "date_claims_paid": DATE,
    "date_of_subrogation": DATE,
    "date_reopened": DATE,
    "date_claim_denied": DATE,
    "reason_for_denial": TEXT,
    "date_claim_withdrawn": DATE,
    "amount_claimed": MONEY,
    "severity_of_loss": TEXT,
    "other_disbursements": MONEY,
    "initial_reserve_value": MONEY,
    "date_of_last_correspondence_sent": DATE,
    "date_of_last_correspondence_received": DATE,
    "claims_examiner": TEXT,
    "premises_number": TEXT,
    "building_number": TEXT,
    "class_code": TEXT,
    "subrogation_recovered_this_month": MONEY,
    "subrogation_previously_recovered": MONEY,
    "total_subrogation_recovered": MONEY,
    "salvage_recovered_this_month": MONEY,
    "salvage_previously_recovered": MONEY,
    "total_salvage_recovered": MONEY,
    "deductible_recovered_this_month": MONEY,
    "deductible_previously_recovered": MONEY,
    "total_deductible_recovered": MONEY,
    "gross_recovery_received_this_month": MONEY,
    "gross_recovery_previously_received": MONEY,
    "gross_recovery_total": MONEY,
    "recovery_fees_paid_this_month": MONEY,
    "recovery_fees_paid_previously_paid": MONEY,
    "recovery_fees_total": MONEY,
    "driver_age": INTEGER,
    "cargo_hauled": TEXT,
    "reefer_claim": TEXT,
    "reefer_age": INTEGER,
    "cargo_total_insured_value": MONEY,
    "vehicle_unit_age": INTEGER,
    "vehicles_total_insured_value": MONEY,
    "towing_storage_fees": MONEY,
    "trailer_interchange": TEXT,
    "non_owned_trailer": TEXT,
    "mtc_peril": TEXT,
    "fault": TEXT,
    "distance": INTEGER,
    "year_of_account": INTEGER,
}

# Catalogue columns that are never exported, regardless of the caller.
DENIED_COLUMNS = (
    "date_of_loss_to",
    "reg_no_of_vehicle_etc",
    "ceded_reinsurance",
    "medical_plan",
    "patient_name",
    "treatment_type",
    "country_of_treatment",
    "date_of_treatment",
)

EXPORTABLE_COLUMNS = tuple(name for name in CATALOGUE if name not in DENIED_COLUMNS)


def select_export_columns(requested_cols: Iterable[str]) -> tuple[str, ...]:
    """Return the requested columns in catalogue order, dropping duplicate, unknown and denied names."""
    normalized_names = {fold_value(name) for name in requested_cols}
    return tuple(name for name in EXPORTABLE_COLUMNS if name in normalized_names)
