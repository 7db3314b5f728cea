"""Tests for up-front argument validation and request defaults, plus sample raw call payloads."""

from dataclasses import replace
from datetime import date

import pytest

from claimloom import (
    Caller,
    Dates,
    ExportMode,
    ExportRequest,
    InvalidArgument,
    Selection,
    SeverityFilter,
)
from claimloom.sources.tables import read_table

ADMIN = Caller("admin")

EXPORT_CALL = {
    "kind": "Export ",
    "user_role": "tpa",
    "role_value": "Acme, Inc",
    "umr_criteria": "ACTIVE",
    "parameter_list": '[{"name":"coverholder_name","value":[" North\\n,South",null]},'
    '{"name":"modified_on","value":"2024-03-31,2024-01-01,2024-02-01"}]',
    "flag_list": '[{"name":"Non_Critical_Flag","value":"1"}]',
    "column_list": '["Total_Incurred","Patient_Name","TPA_Name","tpa_name"]',
    "group_by": '["Risk_Code"]',
    "export_by": "UMR",
    "group_by_selection": "broker",
}
BROWSE_CALL = {
    "kind": "browse",
    "user_role": "admin",
    **dict.fromkeys(["umr_criteria", "fcp_status", "reserve", "claim_status"], "All"),
    "page_no": 2,
    "page_size": 10,
    "sort_by": "created_on DESC, umr",
}

# Synthetic inputs that attempt JSON injection or only resemble a valid array.
INVALID_OBJECT_ARRAYS = [
    "[] and more",
    '[{"name":"TPA_Name","value":"X"}],"page":1',
    '[{"name":"TPA_Name","value":"X"}]}]] junk',
    '[],[{"name":""}]]',
    '{"name":"TPA_Name"}',
    '["{}"]',
    "[{}, 1]",
    "[[]]",
    "[null]",
    "null",
    "",
    "[{'name':'TPA_Name'}]",
    "[{1:2}]",
    '[{"value":01}]',
    '[{"value":NaN}]',
]
INVALID_STRING_ARRAYS = [
    '["notes"],"x":1',
    '["notes",1]',
    '["notes",null]',
    '["notes",]',
    '["notes" "x"]',
    '"notes"',
]

# Synthetic calls, each paired with the argument that should fail validation (None if the call is valid).
INVALID_CALLS = [
    (EXPORT_CALL | {"kind": None, "user_role": None}, "kind"),
    (EXPORT_CALL | {"user_role": " TPA"}, "user_role"),
    (EXPORT_CALL | {"umr_criteria": "Live"}, "umr_criteria"),
    (EXPORT_CALL | {"umr_criteria": "Live", "kind": "facets"}, None),
    *(
        (EXPORT_CALL | {"parameter_list": text}, "parameter_list")
        for text in INVALID_OBJECT_ARRAYS
    ),
    (
        EXPORT_CALL
        | {"parameter_list": '[{"name":"TPA_Name","value":"X","value":"Y"}]'},
        None,
    ),
    (EXPORT_CALL | {"flag_list": '[],"x":1'}, "flag_list"),
    *(
        (EXPORT_CALL | {"column_list": text}, "column_list")
        for text in INVALID_STRING_ARRAYS
    ),
    (
        EXPORT_CALL
        | {"parameter_list": '[{"name":"modified_on","value":"2024-01-01"}]'},
        "parameter_list",
    ),
    (
        EXPORT_CALL
        | {
            "parameter_list": '[{"name":"modified_on","value":"2024-01-01,2023-02-29"}]'
        },
        "parameter_list",
    ),
    (
        EXPORT_CALL | {"flag_list": '[{"name":"Non_Critical_Flag","value":2}]'},
        "flag_list",
    ),
    (EXPORT_CALL | {"column_list": '["Patient_Name"]'}, "column_list"),
    (EXPORT_CALL | {"group_by": "[]"}, "group_by"),
    (EXPORT_CALL | {"group_by": None, "flag_list": " [ ] "}, None),
    (EXPORT_CALL | {"export_by": "broker"}, "export_by"),
    (
        EXPORT_CALL | {"export_by": "", "group_by_selection": "TPA"},
        "group_by_selection",
    ),
    (BROWSE_CALL | {"fcp_status": "True"}, "fcp_status"),
    (BROWSE_CALL | {"reserve": "1", "claim_status": "Open"}, "reserve"),
    (BROWSE_CALL | {"page_no": 0}, "page_no"),
    (BROWSE_CALL | {"page_size": None}, "page_size"),
    (BROWSE_CALL | {"sort_by": "umr; drop table contracts"}, "sort_by"),
]


@pytest.mark.parametrize(
    ("argument", "build"),
    [
        ("role", lambda: Caller(None)),
        ("role", lambda: Caller("Broker")),
        ("groups", lambda: Caller("TPA", "Acme")),
        ("umrs", lambda: Selection(umrs=[1])),
        ("modified_range", lambda: Dates(modified_range=[date(2024, 1, 1)])),
        ("periods", lambda: Dates(periods=["2024-01-31"])),
        ("group_by", lambda: SeverityFilter([], critical=1)),
        ("group_by", lambda: SeverityFilter(["region"], critical=1)),
        ("flags", lambda: SeverityFilter(["risk_code"], critical=2)),
        ("export_by", lambda: ExportMode("broker")),
        ("folder", lambda: ExportMode("", "TPA")),
        ("folder", lambda: ExportMode("", "notes")),
        ("folder", lambda: ExportMode("umr", "patient_name")),
        (
            "folder",
            lambda: ExportRequest(
                ADMIN, ["notes"], ExportMode("umr", "class_of_business")
            ),
        ),
        ("columns", lambda: ExportRequest(ADMIN, ["patient_name", "id"])),
        ("status", lambda: ExportRequest(ADMIN, ["notes"], status="Live")),
    ],
)
def test_typed_arguments_are_validated_on_construction(argument, build):
    with pytest.raises(InvalidArgument) as exc_info:
        build()
    assert exc_info.value.argument == argument


def test_reused_request_defaults_to_new_caller_groups():
    request = replace(
        ExportRequest(Caller("TPA", ["First"]), ["notes"]),
        caller=Caller("TPA", ["Second"]),
    )
    assert request.effective_selection == Selection(tpas=["Second"])
