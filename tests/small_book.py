"""A synthetic book of business, small enough to calculate expected results by hand.

Section X has a lead and a following underwriter, and one claim that was open in January and closed in February.
Section Y has no lead, a coverholder that is linked as a group rather than through an alias, and one denied claim.
"""

from datetime import date, datetime

from claimloom.functions.status import RESERVE_COLUMNS
from claimloom.vocabulary import PERIOD, STORED_CONTRACT_KEY, STORED_SECTION_KEY, UMR

JANUARY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 29)
UMR_X, UMR_Y = "B0001X", "B0002Y"
SECTION_X, SECTION_Y = "B0001X_PD_1", "B0002Y_0_0"
KEY_X = "B0001X_PD_0_1_USD_2023"
KEY_Y = "B0002Y_0_0_0_GBP_0"

_LINK_X = {
    "umr": UMR_X,
    "risk_code": "PD",
    "section_no": "1",
    STORED_SECTION_KEY: SECTION_X,
}
_LINK_Y = {"umr": UMR_Y, "risk_code": "", STORED_SECTION_KEY: SECTION_Y}


def make_claim_x(row_id, **overrides):
    """Build a row for claim C1, defaulting to a closed February record with zero reserves."""
    return {
        "id": row_id,
        "modified_on": datetime(2024, 3, 5, 23, 59),
        UMR: UMR_X,
        "risk_code": "PD",
        "section_no": "1",
        "settlement_currency": "USD",
        "year_of_account": 2023,
        STORED_SECTION_KEY: SECTION_X,
        STORED_CONTRACT_KEY: KEY_X,
        "tpa_name": "Acme Ltd",
        "coverholder_name": "North MGA",
        "claim_reference": "C1",
        PERIOD: FEBRUARY,
        "claim_status": "closed",
        "total_incurred": 100,
        **dict.fromkeys(RESERVE_COLUMNS, 0),
        **overrides,
    }


def make_claim_y(row_id, **overrides):
    """Build a row for claim C2, defaulting to a denied February record with only a defence fee reserve."""
    section = {
        UMR: UMR_Y,
        "risk_code": " ",
        "section_no": None,
        "settlement_currency": "GBP",
        "year_of_account": None,
    }
    keys = {STORED_SECTION_KEY: SECTION_Y, STORED_CONTRACT_KEY: KEY_Y}
    parties = {"tpa_name": "Acme Inc", "coverholder_name": "South"}
    claim = {
        "claim_reference": "C2",
        "claim_status": "Denied",
        "reserve_defence_fees": 50,
    }
    return make_claim_x(row_id, **section | keys | parties | claim | overrides)


def small_tables():
    open_fields = {
        PERIOD: JANUARY,
        "modified_on": datetime(2024, 2, 5),
        "claim_status": "open",
        "reserve_indemnity": 100,
    }
    billing_amounts = {
        date(2023, 12, 31): 5,
        JANUARY: 10,
        FEBRUARY: 20,
        date(2024, 3, 31): 40,
    }
    billing_keys = {
        "umr": UMR_X,
        "risk_code": "PD",
        "section_no": "1",
        "bdx_key": KEY_X,
    }
    billing_parties = {"tpa": "ACME ", "coverholder": "North", "underwriter": "A-1"}
    active = {"bdx_status": True}
    return {
        "claims": [make_claim_x(1, **open_fields), make_claim_x(2), make_claim_y(3)],
        "contracts": [
            {
                "id": 1,
                "umr": UMR_X,
                "umr_rc_cc_sn": KEY_X,
                "umr_rc_sn": SECTION_X,
                "fcp_status": True,
                **active,
            },
            {
                "id": 2,
                "umr": UMR_Y,
                "umr_rc_cc_sn": KEY_Y,
                "umr_rc_sn": SECTION_Y,
                "fcp_status": False,
                **active,
            },
        ],
        "integrity_results": [
            {"data_row_id": 1, "critical_error_flag": True, "non_critical_flag": False},
            {"data_row_id": 2, "critical_error_flag": False, "non_critical_flag": True},
            {
                "data_row_id": 3,
                "critical_error_flag": False,
                "non_critical_flag": False,
            },
        ],
        "billing": [
            {**billing_keys, **billing_parties, PERIOD: period, "amount": amount}
            for period, amount in billing_amounts.items()
        ],
        "tpa_parties": [
            {"id": 1, "tpa": "Acme"},
            {"id": 2, "parent_id": 1, "tpa": "Acme Ltd"},
            {"id": 3, "parent_id": 1, "tpa": "Acme Inc"},
        ],
        "coverholder_parties": [
            {"id": 1, "coverholder": "North"},
            {"id": 2, "parent_id": 1, "coverholder": "North MGA"},
            {"id": 3, "coverholder": "South"},
        ],
        "underwriter_parties": [
            {"id": 1, "underwriter": "Syn A"},
            {"id": 2, "underwriter": "Syn B"},
            {"id": 3, "parent_id": 1, "underwriter": "A-1"},
            {"id": 4, "parent_id": 2, "underwriter": "B-1"},
        ],
        "tpa_links": [
            {
                "rls_tpa_id": 2,
                **_LINK_X,
                "tpa_umr_risk_section": f"ACME LTD_{SECTION_X}",
            },
            {
                "rls_tpa_id": 3,
                **_LINK_Y,
                "tpa_umr_risk_section": f"ACME INC_{SECTION_Y}",
            },
        ],
        "coverholder_links": [
            {
                "rls_coverholder_id": 2,
                **_LINK_X,
                "coverholder_umr_risk_section": f"NORTH MGA_{SECTION_X}",
            },
            {
                "rls_coverholder_id": 3,
                **_LINK_Y,
                "coverholder_umr_risk_section": f"SOUTH_{SECTION_Y}",
            },
        ],
        "underwriter_links": [
            {"rls_underwriter_id": 3, **_LINK_X, "is_lead": True},
            {"rls_underwriter_id": 4, **_LINK_X, "is_lead": False},
            {"rls_underwriter_id": 4, **_LINK_Y, "is_lead": False},
        ],
    }
