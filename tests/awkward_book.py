"""Random tables sampled from small pools of edge-case values, so that rare collisions occur frequently.

All data is synthetic, including the deliberately malformed JSON.
"""

import json
from datetime import date, datetime
from random import Random

from claimloom.functions.status import RESERVE_COLUMNS
from claimloom.modes import NAMED_MODE_FOLDER_OPTIONS, NAMED_MODES
from claimloom.vocabulary import (
    PERIOD,
    ROLES,
    STORED_CONTRACT_KEY,
    STORED_SECTION_KEY,
    UMR,
)

# Key collision: 'B1000_A' with code 'B' and 'B1000' with code 'A_B'. File name collision: 'B1000_A' and 'B1000-A'.
UMRS = ["B1000", "B1000_A", "B1000-A", "b1000 ", "B2/gl", "None", "", "0", None]
RISK_CODES = ["GL", "B", "A_B", "gl ", "0", "", "  ", None]
SECTION_NUMBERS = ["1", "1_2", "1-2", " ", None]
CAT_CODES = ["24A", "0", "", None]
PERIODS = [
    date(2023, 12, 31),
    date(2024, 6, 30),
    date(2024, 7, 15),
    date(2024, 7, 31),
    date(2024, 9, 30),
    None,
]
TIMESTAMPS = [
    datetime(2024, 1, 1),
    datetime(2024, 6, 30, 23, 59, 59),
    datetime(2024, 7, 1),
    datetime(2024, 9, 30, 23, 59, 59),
    datetime(2025, 2, 1),
    None,
]
STATUSES = [
    "open",
    "Closed",
    "CLOSED ",
    " closed",
    "closed\t",
    "cl",
    "re-closed",
    "withdrawn",
    "denied",
    None,
]
AMOUNTS = [0, 10, 10, 250.75, -5, None]
FLAGS = [True, True, True, False, False, None]

GROUPS = {"TPA": "Quorvane", "Coverholder": "Brelwick", "Underwriter": "Tavrenne"}


def generate_edge_case_tables(seed):
    rng = Random(seed)
    sections = [
        tuple(map(rng.choice, (UMRS, RISK_CODES, SECTION_NUMBERS))) for _ in range(30)
    ]
    sections += [("B1000_A", "B", "1"), ("B1000", "A_B", "1")]
    contracts = [
        (
            *rng.choice(sections),
            rng.choice(CAT_CODES),
            rng.choice(["USD", "", None]),
            rng.choice([2024, None]),
        )
        for _ in range(110)
    ]
    tables = {
        "claims": [
            _make_claim(rng, row_id, rng.choice(contracts[: rng.choice([12, 110])]))
            for row_id in range(600)
        ],
        "contracts": _with_duplicates(
            rng,
            [
                _make_contract(rng, row_id, rng.choice(contracts))
                for row_id in range(170)
            ],
        ),
        "integrity_results": _with_duplicates(
            rng, [_make_integrity_result(rng) for _ in range(160)]
        ),
        "billing": _with_duplicates(
            rng, [_make_transaction(rng, rng.choice(contracts)) for _ in range(500)]
        ),
        "requests": [
            {
                "request_id": n,
                "requested_at": rng.choice(TIMESTAMPS),
                **_make_call(rng, 0.08),
            }
            for n in range(500)
        ],
        "saved_requests": [
            {"request_id": n - 3, **_make_call(rng, 0.01)} for n in range(48)
        ],
    }
    for role in ROLES:
        prefix = role.lower()
        tables[f"{prefix}_parties"] = [
            dict(zip(("id", "parent_id", prefix), party)) for party in _parties(role)
        ]
        tables[f"{prefix}_links"] = _with_duplicates(
            rng, [_make_link(rng, role, rng.choice(sections)) for _ in range(150)]
        )
    return tables


def _parties(role):
    group = GROUPS[role]
    groups = [
        group,
        f"{group.upper()} ",
        "Delmirrow",
        "A_B",
        "A-B",
        "None",
        "",
        "0",
        None,
        "Émile, fils/2",
    ]
    aliases = [
        f"{group} One",
        f"{group} one ",
        "Second",
        "A_B",
        "A-B",
        "None",
        "",
        "0",
        None,
        "émile",
    ]
    return [
        *((party_id, None, name) for party_id, name in enumerate(groups)),
        *((10 + parent_id, parent_id, name) for parent_id, name in enumerate(aliases)),
        (20, 0, "Second"),
        (21, 0, None),
        (22, 10, group),
        (23, 22, "Deep"),
        (24, 99, "Orphan"),
        (25, 24, "Orphan's child"),
        (26, 27, "Loop"),
        (27, 26, "Pool"),
        (28, 27, "Into the loop"),
        (29, 29, "Own parent"),
    ]


def _name(rng, role):
    return rng.choice(
        [f"{GROUPS[role]} One", "SECOND", GROUPS[role], rng.choice(_parties(role))[2]]
    )


def _stored_key(rng, umr, *codes):
    if umr is None or rng.random() < 0.04:
        return rng.choice([None, "B1000_A_B_1"])
    return "_".join(
        [umr, *(str(code) if str(code or "").strip(" ") else "0" for code in codes)]
    )


def _with_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 8)


def _make_claim(rng, row_id, contract):
    umr, risk_code, section_no, cat_code, currency, year = contract
    paid_columns = [
        f"{prefix}_{suffix}"
        for prefix in ("previously_paid", "paid_this_month")
        for suffix in ("indemnity", "fees")
    ]
    return {
        "id": row_id,
        "modified_on": rng.choice(TIMESTAMPS),
        STORED_SECTION_KEY: _stored_key(rng, umr, risk_code, section_no),
        STORED_CONTRACT_KEY: _stored_key(
            rng, umr, risk_code, cat_code, section_no, currency, year
        ),
        UMR: rng.choice([umr] * 20 + UMRS[-3:]),
        "risk_code": risk_code,
        "section_no": section_no,
        "lloyds_cat_code": cat_code,
        "settlement_currency": currency,
        "year_of_account": year,
        PERIOD: rng.choice(PERIODS),
        "tpa_name": _name(rng, "TPA"),
        "coverholder_name": _name(rng, "Coverholder"),
        "claim_reference": rng.choice(
            [f"C{rng.randrange(40)}"] * 3 + ["c1", "", "0", None]
        ),
        "claim_status": rng.choice(STATUSES),
        "date_of_loss_from": rng.choice([date(2023, 5, rng.randint(1, 30)), None]),
        "certificate_reference": rng.choice(
            ["X", "x ", f"P{rng.randrange(9)}", " ", None]
        ),
        "claimant_name": rng.choice(["X", f"N{rng.randrange(9)}", "", None]),
        "notes": rng.choice(
            ['a "b", c', "two\r\nlines\n", " padded ", "\\", "損害 🌀", "", None]
        ),
        **{
            name: rng.choice([0] * 40 + AMOUNTS)
            for name in (*RESERVE_COLUMNS, "reserve_defence_fees")
        },
        **{name: rng.choice(AMOUNTS) for name in (*paid_columns, "total_incurred")},
    }


def _make_contract(rng, row_id, contract):
    umr, risk_code, section_no, cat_code, currency, year = contract
    return {
        "id": row_id,
        "umr": rng.choice([umr] * 20 + [None]),
        "risk_code": risk_code,
        "section_no": section_no,
        "cat_code": cat_code,
        "umr_rc_cc_sn": _stored_key(
            rng, umr, risk_code, cat_code, section_no, currency, year
        ),
        "umr_rc_sn": _stored_key(rng, umr, risk_code, section_no),
        "fcp_start_date": rng.choice(PERIODS),
        **{name: rng.choice(TIMESTAMPS) for name in ("created_on", "modified_on")},
        **{
            name: rng.choice(FLAGS)
            for name in ("bdx_status", "fcp_status", "billing_status")
        },
    }


def _make_integrity_result(rng):
    return {
        "data_row_id": rng.choice([rng.randrange(650)] * 9 + [None]),
        "critical_error_flag": rng.choice([False] * 9 + [True, None]),
        "non_critical_flag": rng.choice([False] * 6 + [True, None]),
    }


def _make_transaction(rng, contract):
    umr, risk_code, section_no, cat_code, currency, year = contract
    return {
        "umr": umr,
        "risk_code": risk_code,
        "cat_code": cat_code,
        "section_no": section_no,
        "bdx_key": _stored_key(
            rng, umr, risk_code, cat_code, section_no, currency, year
        ),
        PERIOD: rng.choice([*PERIODS, date(2024, 9, 1), date(2024, 10, 1)]),
        "amount": rng.choice(AMOUNTS),
        **{role.lower(): _name(rng, role) for role in ROLES},
    }


def _make_link(rng, role, section):
    prefix = role.lower()
    key = _stored_key(rng, *section)
    name = _name(rng, role)
    link = {
        f"rls_{prefix}_id": rng.choice(
            [10, rng.randrange(10, 22), rng.randrange(10, 22), rng.randrange(32), None]
        ),
        **dict(zip(("umr", "risk_code", "section_no"), section)),
        STORED_SECTION_KEY: _stored_key(rng, *section),
    }
    if role == "Underwriter":
        return link | {"is_lead": rng.choice([True, False, None])}
    return link | {
        f"{prefix}_{STORED_SECTION_KEY}": (
            None if None in (key, name) else f"{name.upper()}_{key}"
        )
    }


def _make_call(rng, fault_rate):
    def sample_value(valid, invalid):
        return rng.choice([*invalid, None] if rng.random() < fault_rate else valid)

    role = rng.choice(ROLES)
    group = GROUPS[role]
    flag_names = "Critical_Error_Flag", "non_critical_flag "
    flags = [{"name": name, "value": rng.choice([0, 1, "1"])} for name in flag_names]
    parameters = json.dumps(
        [_make_parameter(rng) for _ in range(rng.choice([0, 0, 1, 1, 2, 3]))]
    )
    columns = [
        "Notes",
        "TOTAL_INCURRED ",
        "claim_reference",
        "Patient_Name",
        " risk_code",
        "id",
        "Claim_Status",
    ]
    return {
        "kind": sample_value(
            ["export", "Export ", "facets", "browse"], ["preview", " export"]
        ),
        "user_role": sample_value(
            ["admin", "ADMIN", role, role, f"{role.upper()} "], ["Broker", ""]
        ),
        "role_value": rng.choice(
            [group, group, f"{group.lower()} ", f"{group},A_B", f" {group}", "", None]
        ),
        "uw_option": rng.choice(["Lead", "follow ", "Both", None]),
        "umr_criteria": sample_value(["Active", "inactive", "All ", "All"], ["Live"]),
        "parameter_list": sample_value(
            [parameters],
            [parameters[:-1], f"{parameters}]", "[1]", "[null]", "{}", '"[]"', ""],
        ),
        "flag_list": sample_value(
            ["[]", json.dumps(rng.sample(flags, rng.choice([1, 2, 2])))],
            [
                json.dumps(flags * 2),
                '[{"name":"Critical_Error_Flag","value":true}]',
                '[{"value":1}]',
                "[[]]",
                "[",
            ],
        ),
        "column_list": sample_value(
            [json.dumps(rng.choices(columns, k=5))],
            ['["id"]', "[]", '["notes",1]', '["notes"'],
        ),
        "group_by": sample_value(
            [
                json.dumps(
                    rng.sample(
                        [
                            UMR,
                            "Risk_Code",
                            "section_no ",
                            "claim_reference",
                            "year_of_account",
                        ],
                        2,
                    )
                )
            ],
            ["[]", '["id"]', '["risk_code",null]'],
        ),
        "export_by": sample_value([*NAMED_MODES, "UMR ", "", "", " "], ["broker"]),
        "group_by_selection": sample_value(
            [*NAMED_MODE_FOLDER_OPTIONS, "broker "], ["Region"]
        ),
        "fcp_status": sample_value(["All", "All", "active", "Inactive"], ["Yes"]),
        "reserve": sample_value(["All", "true", "False "], ["1"]),
        "claim_status": sample_value(["All", "True", "false"], ["Open"]),
        "page_no": sample_value([1, 1, 2, 9], [0]),
        "page_size": sample_value([1, 7, 50], [-1]),
        "search_text": rng.choice([None, "", "GL", "0_a", "%1", "\\", "'"]),
        "sort_by": sample_value(
            [
                "id DESC",
                " umr , bdx_status desc ",
                "claim_status desc,cat_code  asc",
                "created_on",
            ],
            ["", "umr,", "umr up", "umr\n", "1; drop table contracts"],
        ),
    }


def _make_parameter(rng):
    role = rng.choice(ROLES)
    dates = ["2024-09-30", "2023-12-31", " 2024-07-31\t", "2024-06-30", ""]
    name, candidates = rng.choice(
        [
            (
                f"{role}_Name",
                [
                    GROUPS[role],
                    f"\n{GROUPS[role].upper()}\N{NO-BREAK SPACE}",
                    "A_B,none",
                    "Nobody",
                ],
            ),
            (
                f"{role.lower()}_name ",
                [
                    GROUPS[role],
                    "Delmirrow",
                    f"{GROUPS[role]} One",
                    "Émile, fils/2",
                    "0",
                ],
            ),
            ("Unique_Market_Reference_UMR", [*UMRS[:-1], "B9"]),
            ("Reporting_Period_End_Date", dates * 6 + ["2024-02-30", "2024-7-31"]),
            ("modified_on", dates * 6 + ["2024-07-31 10:00", "0000-01-01"]),
            (rng.choice(["Class_of_Business", None]), ["[1]", "x"]),
        ]
    )
    sampled = rng.choices(candidates, k=rng.choice([2, 2, 3]))
    value = rng.choice(
        [sampled] * 6
        + [",".join(sampled)] * 4
        + [[*sampled, None], [None], [], 0, [0, True], None]
    )
    return rng.choice(
        [{"name": name, "type": "list", "value": value}] * 9
        + [{"value": value, "name": name}, {}]
    )
