"""Check jobs against hand-computed results on the small dataset, extended with nulls, ties and duplicates."""

import json
from datetime import date, datetime
from itertools import product

import pytest

from claimloom.jobs.exports.merge_losses import export_merge_losses
from claimloom.jobs.loading.version_history import claim_version_history
from claimloom.jobs.positions.current import largest_open_claims
from claimloom.jobs.positions.movements import open_claim_movements
from claimloom.jobs.quality.consistency import contract_flag_conflicts
from claimloom.jobs.registry import discover_jobs
from claimloom.vocabulary import (
    PERIOD,
    ROLES,
    STORED_CONTRACT_KEY,
    STORED_SECTION_KEY,
    UMR,
    UMR_FIELD,
)
from tests.small_book import (
    FEBRUARY,
    JANUARY,
    KEY_X,
    KEY_Y,
    SECTION_X,
    SECTION_Y,
    make_claim_x,
    make_claim_y,
    small_tables,
)
from tests.small_book import UMR_X as X
from tests.small_book import UMR_Y as Y
from tests.support import to_multiset, values, write_tables

DECEMBER = date(2023, 12, 31)
DEC = date(2023, 12, 1)
JAN = date(2024, 1, 1)
FEB = date(2024, 2, 1)
MAR = date(2024, 3, 1)
IN_DEC, IN_JAN, IN_FEB = (
    f"RptDate-{period}" for period in (DECEMBER, JANUARY, FEBRUARY)
)
LOADED = make_claim_x(0)["modified_on"]
ASKED = datetime(2024, 5, 1)
# Computed key for the only row with a catastrophe code. Its stored key is KEY_X.
KEY_W = "B0001X_PD_W_1_USD_2023"
TOTAL, AMOUNT = "decimal(28,2)", "decimal(18,2)"


def parameters(**selections):
    return json.dumps(
        [{"name": name, "value": value} for name, value in selections.items()]
    )


@pytest.fixture(scope="module")
def ragged_dir(tmp_path_factory):
    tables = small_tables()
    tables["claims"] = [
        tables["claims"][0]
        | {"previously_paid_indemnity": 0, "paid_this_month_indemnity": 10},
        make_claim_x(2, previously_paid_indemnity=10),
        make_claim_y(3, class_of_business="Property "),
        make_claim_x(4, previously_paid_indemnity=15, total_incurred=120),
        make_claim_x(
            5,
            claim_reference="C3",
            claim_status=None,
            total_incurred=70,
            modified_on=None,
        )
        | {PERIOD: JANUARY, "tpa_name": "Stranger", "lloyds_cat_code": "W"},
        make_claim_x(6, claim_reference="C4") | {PERIOD: None},
        make_claim_x(7, total_incurred=None)
        | dict.fromkeys([UMR, STORED_CONTRACT_KEY, STORED_SECTION_KEY]),
        make_claim_y(
            8, claim_status="open", total_incurred=30, class_of_business="None"
        )
        | {PERIOD: DECEMBER},
    ]
    tables["contracts"][0]["billing_status"] = True
    tables["integrity_results"] += [
        {"data_row_id": 3, "non_critical_flag": True},
        {"data_row_id": 99, "critical_error_flag": True},
    ]
    tables["billing"] += [
        {"umr": Y, "bdx_key": KEY_Y, PERIOD: DECEMBER},
        {"umr": Y, "bdx_key": KEY_Y, PERIOD: FEBRUARY, "amount": -3, "tpa": "Other"},
        {"umr": X, "bdx_key": KEY_X, "amount": 7},
    ]
    for table, duplicate_index in {
        "contracts": 0,
        "integrity_results": 1,
        "billing": 2,
        "tpa_links": 0,
    }.items():
        tables[table].append(tables[table][duplicate_index])
    overreach_params = parameters(
        Underwriter_Name=["Syn B", "syn b ", "Syn A"], **{UMR_FIELD: "nowhere"}
    )
    unmatched_params = parameters(
        TPA_Name="Acme Ltd", **{UMR_FIELD: ["NOWHERE", "b0001x"]}
    )
    tables["requests"] = [
        {
            "request_id": 1,
            "requested_at": ASKED,
            "kind": "export",
            "parameter_list": overreach_params,
        }
        | {"user_role": "underwriter", "role_value": "Syn A"},
        {
            "request_id": 2,
            "kind": "facets",
            "user_role": "admin",
            "parameter_list": unmatched_params,
        },
    ]
    return write_tables(tmp_path_factory.mktemp("ragged"), **tables)


KEYS_OF_X = (
    KEY_X,
    "B0001X_PD_0_1",
    SECTION_X,
    "B0001X_PD_0",
    "B0001X_0",
    "B0001X_PD",
    "1",
    "0",
)
KEYS_OF_Y = (
    KEY_Y,
    "B0002Y_0_0_0",
    SECTION_Y,
    "B0002Y_0_0",
    "B0002Y_0",
    "B0002Y_0",
    "0",
    "0",
)
ON_X = (X, "PD", "1", SECTION_X)
ON_Y = (Y, "0", "0", SECTION_Y)
FLAG_SETTINGS = [(0, 0), (0, 1), (1, 0), (1, 1), (1, None), (None, 1), (None, None)]
EXPECTED_PASSING_COUNTS = {
    "umr": [2, 2, 7, 5, 5, 0, 8],
    "section": [2, 2, 7, 5, 5, 0, 8],
    "claim": [2, 2, 5, 3, 3, 0, 8],
}
ACME = ("TPA", "acme")
NORTH = ("Coverholder", "north")
SYN_A = ("Underwriter", "syn a")
SYN_B = ("Underwriter", "syn b")

# Expected column types and rows for each job.
EXPECTED_RESULTS = {
    "billing_by_month": (
        f"string date bigint {TOTAL} {TOTAL}",
        [
            (KEY_X, DEC, 1, 5, 0),
            (KEY_X, JAN, 1, 10, 5),
            (KEY_X, FEB, 2, 40, 15),
            (KEY_X, MAR, 1, 40, 55),
        ]
        + [(KEY_Y, DEC, 1, 0, 0), (KEY_Y, JAN, 0, 0, 0), (KEY_Y, FEB, 1, -3, 0)],
    ),
    "billing_reconciliation": (
        f"string date bigint bigint {TOTAL} string boolean",
        [
            (KEY_X, DEC, 0, 1, 5, "unreported", True),
            (KEY_X, JAN, 1, 1, 10, "matched", True),
            (KEY_X, FEB, 2, 2, 40, "matched", True),
            (KEY_X, MAR, 0, 1, 40, "unreported", True),
            (KEY_Y, DEC, 1, 1, 0, "matched", False),
            (KEY_Y, FEB, 1, 1, -3, "matched", False),
            (KEY_W, JAN, 1, 0, 0, "unbilled", None),
        ],
    ),
    "unattributed_billing": (
        f"string string string bigint {TOTAL}",
        [(role, None, "no_period", 1, 7) for role in ROLES]
        + [("TPA", None, "no_name", 1, 0), ("TPA", "Other", "other_name", 1, -3)]
        + [
            ("Coverholder", None, "no_name", 2, -3),
            ("Underwriter", None, "no_name", 2, -3),
        ],
    ),
    "claim_export_keys": (
        "bigint" + " string" * 8,
        [(row_id, *KEYS_OF_X) for row_id in (1, 2, 4, 6)]
        + [(3, *KEYS_OF_Y), (8, *KEYS_OF_Y), (7, *[None] * 6, "1", "0")]
        + [
            (
                5,
                KEY_W,
                "B0001X_PD_W_1",
                SECTION_X,
                "B0001X_PD_W",
                "B0001X_W",
                "B0001X_PD",
                "1",
                "W",
            )
        ],
    ),
    "billing_totals_by_mode": (
        f"string string string {TOTAL} {TOTAL}",
        [
            ("umr", "", X, 40, 15),
            ("umr", "", Y, -3, 0),
            ("tpa", "", "Acme", 40, 15),
            ("", "", "", 37, 15),
        ]
        + [("lloyds_cat_code", "", "0", 37, 15), ("lloyds_cat_code", "", "W", 0, 0)]
        + [("", "Underwriter", "A-1", 40, 15), ("", "Underwriter", "B-1", 37, 15)]
        + [("", "Coverholder", "North", 40, 15), ("", "Coverholder", "South", -3, 0)]
        + [("", "Broker", "B0001", 40, 15), ("", "Broker", "B0002", -3, 0)],
    ),
    "file_manifest_by_mode": (
        "string string string string string bigint bigint",
        [
            ("umr", "", IN_FEB, "", None, 1, 1),
            ("umr", "", IN_JAN, "", f"North-{X}-({IN_JAN})", 2, 2),
            ("umr", "", IN_FEB, "", f"North-{X}-({IN_FEB})", 3, 2),
            ("umr", "", IN_DEC, "", f"South-{Y}-({IN_DEC})", 4, 1),
            ("umr", "", IN_FEB, "", f"South-{Y}-({IN_FEB})", 5, 1),
            ("tpa", "", IN_JAN, "", f"0-({IN_JAN})", 1, 1),
            ("tpa", "", IN_FEB, "", f"0-({IN_FEB})", 2, 1),
            ("tpa", "", IN_DEC, "", f"Acme-({IN_DEC})", 3, 1),
            ("tpa", "", IN_JAN, "", f"Acme-({IN_JAN})", 4, 1),
            ("tpa", "", IN_FEB, "", f"Acme-({IN_FEB})", 5, 3),
        ],
    ),
    "numeric_column_totals": (
        f"string date bigint {TOTAL} {TOTAL}",
        [
            (KEY_X, JANUARY, 1, 100, 10),
            (KEY_X, FEBRUARY, 2, 220, None),
            (KEY_X, None, 1, 100, None),
        ]
        + [(KEY_Y, DECEMBER, 1, 30, None), (KEY_Y, FEBRUARY, 1, 100, None)]
        + [(KEY_W, JANUARY, 1, 70, None), (None, FEBRUARY, 1, None, None)],
    ),
    "unexportable_claims": (
        "bigint string date string",
        [(6, KEY_X, None, "no_period"), (7, None, FEBRUARY, "no_stored_key")],
    ),
    "claim_canonical_parties": (
        "bigint string string",
        [(row_id, "North", "Acme") for row_id in (1, 2, 4, 6)]
        + [
            (3, "South", "Acme"),
            (8, "South", "Acme"),
            (5, "North", None),
            (7, None, None),
        ],
    ),
    "claim_underwriters": (
        "bigint string string",
        [
            *product((1, 2, 4, 5, 6), ("A-1", "B-1"), ["B0001"]),
            *product((3, 8), ["B-1"], ["B0002"]),
            (7, None, None),
        ],
    ),
    "party_name_exceptions": (
        "string string string string array<string> bigint",
        [("TPA", SECTION_X, "STRANGER", "unlinked", [], 1)],
    ),
    "section_severity": (
        "string string string boolean boolean string",
        [
            (X, "PD", "1", True, False, "Critical_Error_Flag"),
            (Y, " ", None, False, False, "No Flag"),
        ],
    ),
    "severity_option_counts": (
        "string int int bigint",
        [
            (grain, *flags, row_count)
            for grain in EXPECTED_PASSING_COUNTS
            for flags, row_count in zip(FLAG_SETTINGS, EXPECTED_PASSING_COUNTS[grain])
        ],
    ),
    "tpa_quality_scorecard": (
        "string date bigint bigint bigint bigint bigint double",
        [
            ("Acme", DEC, 1, 1, 0, 0, 0, None),
            ("Acme", JAN, 1, 0, 0, 0, 1, 1.0),
            ("Acme", FEB, 3, 1, 1, 1, 0, 0.0),
        ]
        + [(None, JAN, 1, 1, 0, 0, 0, None), (None, FEB, 1, 1, 0, 0, 0, None)],
    ),
    "stored_key_audit": (
        "string string string string bigint",
        [
            ("claims", STORED_CONTRACT_KEY, KEY_X, KEY_W, 1),
            ("contracts", "umr_rc_sn", SECTION_X, "B0001X_0_0", 2),
        ],
    ),
    "paid_continuity_breaks": (
        f"string string date string bigint {TOTAL} {TOTAL} {TOTAL}",
        [(X, "C1", FEB, "indemnity", 4, 10, 15, 5)],
    ),
    "missing_bordereaux": ("string date date bigint", [(Y, JAN, DEC, 1)]),
    "incurred_development": (
        f"int string string date bigint {TOTAL}",
        [
            (None, "0", "GBP", DEC, 1, 30),
            (None, "0", "GBP", JAN, 1, 30),
            (None, "0", "GBP", FEB, 1, 100),
        ]
        + [(2023, "PD", "USD", JAN, 2, 170), (2023, "PD", "USD", FEB, 2, 190)],
    ),
    "request_access_overreach": (
        "bigint string string bigint",
        [(1, "syn b", "Underwriter", 1)],
    ),
    "request_dead_selections": (
        "string string bigint timestamp_ntz timestamp_ntz",
        [
            (UMR_FIELD, "nowhere", 2, ASKED, ASKED),
            ("TPA_Name", "acme ltd", 1, None, None),
        ],
    ),
    "principal_sections": (
        "string string string boolean boolean boolean",
        [
            (*ACME, SECTION_X, False, False, True),
            (*ACME, SECTION_Y, False, False, False),
        ]
        + [
            (*NORTH, SECTION_X, False, False, True),
            (*SYN_A, SECTION_X, True, False, True),
        ]
        + [
            (*SYN_B, SECTION_X, False, True, True),
            (*SYN_B, SECTION_Y, False, True, False),
        ],
    ),
    "stacked_party_links": (
        "string bigint string bigint" + " string" * 6 + " boolean",
        [
            *[("TPA", 2, "Acme Ltd", 1, "Acme", *ON_X, f"ACME LTD_{SECTION_X}", None)]
            * 2,
            ("TPA", 3, "Acme Inc", 1, "Acme", *ON_Y, f"ACME INC_{SECTION_Y}", None),
            (
                "Coverholder",
                2,
                "North MGA",
                1,
                "North",
                *ON_X,
                f"NORTH MGA_{SECTION_X}",
                None,
            ),
            ("Coverholder", 3, "South", None, None, *ON_Y, f"SOUTH_{SECTION_Y}", None),
            ("Underwriter", 3, "A-1", 1, "Syn A", *ON_X, None, True),
            ("Underwriter", 4, "B-1", 2, "Syn B", *ON_X, None, False),
            ("Underwriter", 4, "B-1", 2, "Syn B", *ON_Y, None, False),
        ],
    ),
    "principal_claim_visibility": (
        "string string bigint bigint bigint bigint",
        [
            (*ACME, 2, 7, 2, 1),
            (*NORTH, 1, 5, 1, 0),
            (*SYN_A, 1, 5, 1, None),
            (*SYN_B, 2, 7, 2, None),
        ],
    ),
    "section_link_gaps": ("string" + " bigint" * 5, [(SECTION_Y, 1, 1, 0, 1, 2)]),
    "contract_status_rollup": (
        "string string string",
        [(KEY_X, "0,1", "0,1"), (KEY_Y, "0", "0,1"), (KEY_W, "0", "1")],
    ),
    "principal_contract_totals": (
        "string string boolean string string bigint",
        [(*principal, True, "1", "1", 1) for principal in (ACME, NORTH, SYN_A, SYN_B)]
        + [(*principal, True, "0", "1", 1) for principal in (ACME, SYN_B)],
    ),
    "contract_periods": (
        "string date string string bigint",
        [
            (KEY_X, JANUARY, X, SECTION_X, 2),
            (KEY_X, FEBRUARY, X, SECTION_X, 2),
            (KEY_X, None, X, SECTION_X, 1),
        ]
        + [(KEY_Y, DECEMBER, Y, SECTION_Y, 1), (KEY_Y, FEBRUARY, Y, SECTION_Y, 1)],
    ),
    "party_combination_counts": (
        "string string string bigint bigint bigint",
        [
            ("acme", None, None, 2, 2, 7),
            (None, None, "syn b", 2, 2, 7),
            ("acme", None, "syn b", 2, 2, 7),
        ]
        + [
            (*names, 1, 1, 5)
            for names in product(("acme", None), ["north"], ("syn a", "syn b", None))
        ]
        + [("acme", None, "syn a", 1, 1, 5), (None, None, "syn a", 1, 1, 5)],
    ),
    "contract_current_status": (
        f"string bigint bigint bigint {TOTAL} {TOTAL} date",
        [
            (KEY_X, 1, 0, 0, 0, 120, FEBRUARY),
            (KEY_Y, 1, 0, 0, 0, 100, FEBRUARY),
            (KEY_W, 1, 1, 0, 0, 70, JANUARY),
        ],
    ),
    "largest_open_claims": (
        f"string string int string date {AMOUNT}",
        [(X, "USD", 1, "C3", JANUARY, 70)],
    ),
    "catastrophe_exposure": (
        f"string boolean string string bigint {TOTAL}",
        [("syn a", True, "W", "USD", 1, 70), ("syn b", False, "W", "USD", 1, 70)],
    ),
    "open_claim_movements": (
        "string date" + " bigint" * 6,
        [(X, JAN, 0, 2, 0, 0, 2, 0), (X, FEB, 2, 0, 0, 1, 1, 1)]
        + [
            (Y, DEC, 0, 1, 0, 0, 1, 0),
            (Y, JAN, 1, 0, 0, 0, 1, 1),
            (Y, FEB, 1, 0, 0, 1, 0, 0),
        ],
    ),
    "claim_version_history": (
        f"string string date int bigint timestamp_ntz timestamp_ntz boolean bigint array<string> {AMOUNT}",
        [
            (X, "C1", FEBRUARY, 1, 2, LOADED, LOADED, False, 1, [], 100),
            (
                X,
                "C1",
                FEBRUARY,
                2,
                4,
                LOADED,
                None,
                True,
                1,
                ["previously_paid_indemnity", "total_incurred"],
                120,
            ),
            (Y, "C2", FEBRUARY, 1, 3, LOADED, None, True, 1, [], 100),
        ],
    ),
    "export_by_class_of_business": (
        f"bigint string string {AMOUNT} {TOTAL} {TOTAL}",
        [
            (1, "", f"South-{Y}-0-({IN_DEC})", 30, -3, 0),
            (2, "Property ", f"South-{Y}-0-({IN_FEB})", 100, -3, 0),
        ],
    ),
    "export_to_every_party": (
        f"string string string string bigint bigint {TOTAL} {TOTAL} {TOTAL}",
        [(*ACME, IN_JAN, f"North-{X}-({IN_JAN})", 1, 1, 100, 40, 15)]
        + [
            (*party, IN_JAN, f"North-{X}-({IN_JAN})", 1, 2, 170, 40, 15)
            for party in (NORTH, SYN_A, SYN_B)
        ]
        + [
            (*party, IN_FEB, f"North-{X}-({IN_FEB})", 2, 2, 220, 40, 15)
            for party in (ACME, NORTH, SYN_A, SYN_B)
        ]
        + [(*SYN_B, IN_DEC, f"South-{Y}-({IN_DEC})", 3, 1, 30, -3, 0)]
        + [(*SYN_B, IN_FEB, f"South-{Y}-({IN_FEB})", 4, 1, 100, -3, 0)],
    ),
    "reports_from_deduplicated_claims": (
        "string boolean" + " bigint" * 5 + f" {TOTAL}" * 3,
        [(X, True, 1, 1, 1, 3, 2, 10, 40, 15), (Y, True, 1, 0, 1, 2, 2, 0, -3, 0)],
    ),
}

# For the largest results, expected values cover only these rows or columns.
RESULT_FILTERS = {
    "billing_totals_by_mode": lambda df: df.where(
        "export_by IN ('umr', 'tpa', 'lloyds_cat_code', '')"
    ),
    "file_manifest_by_mode": lambda df: df.where("export_by IN ('umr', 'tpa')"),
    "numeric_column_totals": lambda df: df.select(
        *df.columns[:3],
        "total_incurred_current_month_sum",
        "paid_this_month_indemnity_current_month_sum",
    ),
    "claim_version_history": lambda df: df.where(df[PERIOD] == FEBRUARY),
    "export_by_class_of_business": lambda df: df.select(
        "file_number", "group_folder", "file_name", "total_incurred", *df.columns[-2:]
    ),
}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_returns_expected_rows_and_types(spark, ragged_dir, name):
    expected_types, expected_rows = EXPECTED_RESULTS[name]
    result_df = RESULT_FILTERS.get(name, lambda df: df)(
        discover_jobs()[name](spark, ragged_dir)
    )
    assert [data_type for _, data_type in result_df.dtypes] == expected_types.split()
    assert to_multiset(result_df) == to_multiset(expected_rows)


def test_distinct_claims_deduplicated_into_one_row_are_counted_as_hidden(
    spark, tmp_path
):
    claims = [
        make_claim_x(1, total_incurred=500, modified_on=None),
        make_claim_x(2, total_incurred=40),
        make_claim_x(3, claim_reference="C3", total_incurred=70),
        make_claim_x(4, claim_reference="C4", total_incurred=None),
        make_claim_x(5, claim_reference=None, total_incurred=900),
        make_claim_x(6, claim_reference="C6", claim_status="Closed"),
        make_claim_y(7),
    ]
    losses_df = export_merge_losses(
        spark, write_tables(tmp_path, **small_tables() | {"claims": claims})
    )
    assert [data_type for _, data_type in losses_df.dtypes] == [
        "date",
        *["string"] * 4,
        *["bigint"] * 5,
        TOTAL,
    ]
    assert to_multiset(losses_df) == to_multiset(
        [
            (FEBRUARY, X, "North", "USD", f"North-{X}-({IN_FEB})", 1, 6, 12, 2, 2, 40),
            (FEBRUARY, Y, "South", "GBP", f"South-{Y}-({IN_FEB})", 2, 1, 1, 1, 0, 0),
        ]
    )


def test_version_history_skips_unchanged_resubmissions_but_records_reverts(
    spark, tmp_path, home
):
    claims = [
        make_claim_x(row_id, notes=notes)
        for row_id, notes in enumerate([None, None, "", None])
    ]
    data_dir = write_tables(
        tmp_path / "data", claims=[*claims, make_claim_x(9, claim_reference=None)]
    )
    for _ in ("a first run", "a rerun"):
        versions_df = claim_version_history(spark, data_dir, home.root).select(
            "id", "submissions", "changed_columns"
        )
        assert to_multiset(versions_df) == to_multiset(
            [(0, 2, []), (2, 1, ["notes"]), (3, 1, ["notes"])]
        )
    assert values(home.subfolder("claim_versions").read(), "notes") == [None, None, ""]
    assert values(home.subfolder("claim_versions_quarantine").read(), "id") == [9]


def test_claim_can_close_in_first_month_and_reopen(spark, tmp_path):
    claims = [
        make_claim_x(1) | {PERIOD: DECEMBER},
        make_claim_x(2, claim_status=" closed"),
    ]
    movements_df = open_claim_movements(
        spark, write_tables(tmp_path, claims=claims)
    ).drop("umr")
    assert to_multiset(movements_df) == to_multiset(
        [(DEC, 0, 1, 0, 1, 0, 0), (JAN, 0, 0, 0, 0, 0, 0), (FEB, 0, 0, 1, 0, 1, 0)]
    )


def test_flag_conflict_requires_both_true_and_false(spark, tmp_path):
    contracts = [
        *[{"id": 1, "umr_rc_cc_sn": KEY_X, "bdx_status": True, "fcp_status": True}] * 2,
        {"id": 2, "umr_rc_cc_sn": KEY_X, "bdx_status": False},
        {"id": 3, "umr_rc_cc_sn": KEY_Y, "bdx_status": True},
        {"id": 4, "umr_rc_cc_sn": KEY_Y},
        {"id": 5, "umr_rc_cc_sn": "unused", "billing_status": True},
        {"id": 6, "umr_rc_cc_sn": "unused", "billing_status": False},
        {"id": 7, "bdx_status": True},
        {"id": 8, "bdx_status": False},
    ]
    data_dir = write_tables(
        tmp_path, contracts=contracts, claims=small_tables()["claims"]
    )
    conflicts_df = contract_flag_conflicts(spark, data_dir)
    assert [
        data_type for _, data_type in conflicts_df.dtypes
    ] == "string bigint boolean boolean boolean bigint".split()
    assert to_multiset(conflicts_df) == to_multiset(
        [(KEY_X, 2, True, False, False, 2), ("unused", 2, False, False, True, 0)]
    )


def test_largest_open_claims_supports_large_top_n(spark, tmp_path):
    claims = [
        make_claim_x(
            n, claim_reference=f"{n:04}", claim_status=None, total_incurred=-n // 2
        )
        for n in range(5003)
    ]
    largest_df = largest_open_claims(
        spark, write_tables(tmp_path, claims=claims), size=5000
    )
    assert to_multiset(largest_df.select("position", "claim_reference")) == to_multiset(
        (n + 1, f"{n:04}") for n in range(5000)
    )
