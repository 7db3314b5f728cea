"""Tests for running saved requests: batching, quarantine and resuming."""

import pytest
from claimloom.jobs.browser.searches import run_saved_browses
from claimloom.jobs.filters.values import run_saved_facets
from tests.small_book import small_tables
from tests.support import values, write_tables

EXPORT_CALL = {
    "kind": "export",
    "user_role": "admin",
    "umr_criteria": "All",
    "parameter_list": "[]",
    "flag_list": "[]",
    "column_list": '["Claim_Reference"]',
    "export_by": "",
    "group_by_selection": "",
}
SAVED_REQUESTS = [
    {"request_id": 1, **EXPORT_CALL},
    {"request_id": 2, **EXPORT_CALL, "export_by": "umr", "column_list": '["Notes"]'},
    {"request_id": 3, **EXPORT_CALL, "umr_criteria": "Inactive"},
    {"request_id": 4, **EXPORT_CALL, "export_by": "broker"},
    {"request_id": 5, "kind": "facets", "user_role": "admin"},
    {"request_id": 6, "kind": "browse"},
]


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path / "data", **small_tables(), saved_requests=SAVED_REQUESTS
    )


@pytest.mark.parametrize(
    ("job", "folder", "reason"),
    [
        (run_saved_facets, "invalid_facets", "parameter_list"),
        (run_saved_browses, "invalid_browses", "user_role"),
    ],
)
def test_invalid_requests_are_quarantined(spark, data_dir, home, job, folder, reason):
    assert job(spark, data_dir, home.root).count() == 0
    assert values(home.subfolder(folder).read(), "bad_argument") == [reason]
