"""Tests for per-party exports: shuffle volume and file assignment for edge-case rows."""

import pytest

from claimloom.jobs.exports.distribution import export_to_every_party
from claimloom.vocabulary import PERIOD, STORED_CONTRACT_KEY, UMR
from tests.small_book import JANUARY, SECTION_X, make_claim_x, small_tables
from tests.support import (
    assert_matches_sql,
    to_multiset,
    settings,
    stage_metrics,
    write_tables,
)

BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"


def test_rows_are_shuffled_once_plus_once_per_recipient(spark, tmp_path, home):
    claims = [
        make_claim_x(row_id, claim_reference=f"C{row_id}") for row_id in range(2000)
    ]
    num_recipients = 4
    data_dir = write_tables(tmp_path / "data", **small_tables() | {"claims": claims})
    with settings(spark, {BROADCAST_THRESHOLD_SETTING: "-1"}):
        stages = stage_metrics(
            spark, lambda: export_to_every_party(spark, data_dir, home.root)
        )
    exports_df = home.subfolder("party_exports").read()
    assert exports_df.count() == num_recipients * len(claims)
    recipient_df = exports_df.where("recipient = 'north'").drop(
        "party_role", "recipient", "folder"
    )
    assert assert_matches_sql(recipient_df, data_dir, "export_by_umr") == len(claims)
    assert (
        sum(stage.shuffleWriteRecords() for stage in stages) // len(claims)
        == 1 + num_recipients
    )
    assert (
        sum(stage.shuffleReadRecords() for stage in stages) // len(claims)
        == 1 + num_recipients
    )


@pytest.mark.parametrize("limit", ["-1", "10m"])
def test_handles_null_file_names_name_collisions_and_duplicates_across_stored_keys(
    spark, tmp_path, limit
):
    tables = small_tables()
    tables["contracts"].append(
        {"id": 3, "umr_rc_cc_sn": "stale", "umr_rc_sn": SECTION_X, "bdx_status": True}
    )
    tables["coverholder_links"] += [
        {
            "rls_coverholder_id": 2,
            "coverholder_umr_risk_section": f"NORTH MGA_{umr}_PD_1",
        }
        for umr in ("A_B", "A-B")
    ]
    tables["claims"] += [
        make_claim_x(2),
        make_claim_x(4, **{STORED_CONTRACT_KEY: "stale"}),
        make_claim_x(5, **{STORED_CONTRACT_KEY: None}),
        make_claim_x(6, **{PERIOD: None}),
        make_claim_x(7, **{UMR: None}),
        make_claim_x(8, **{PERIOD: JANUARY}, coverholder_name=None, tpa_name=None),
        make_claim_x(9, **{UMR: "A_B"}),
        make_claim_x(10, **{UMR: "A-B"}),
        make_claim_x(11, **{UMR: "A-B", PERIOD: JANUARY}),
    ]
    data_dir = write_tables(tmp_path, **tables)
    with settings(spark, {BROADCAST_THRESHOLD_SETTING: limit}):
        files_df = export_to_every_party(spark, data_dir)
    assert_matches_sql(files_df, data_dir, "export_to_every_party")
    assert to_multiset(
        files_df.where("recipient = 'north'").select(
            "file_name", "file_number", "row_count"
        )
    ) == to_multiset(
        [
            (None, 1, 1),
            (None, 1, 1),
            ("North-A-B-(RptDate-2024-01-31)", 2, 1),
            ("North-A-B-(RptDate-2024-02-29)", 3, 2),
            ("North-B0001X-(RptDate-2024-01-31)", 4, 1),
            ("North-B0001X-(RptDate-2024-02-29)", 5, 1),
        ]
    )
