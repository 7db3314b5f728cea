"""Tests that streams are independent of batching and arrival order, and resume without data loss or duplicates."""

import os
from datetime import date, datetime

import pytest
from pyspark.sql.functions import collect_set

from claimloom.jobs.registry import discover_jobs
from claimloom.streaming import runner, upsert_table
from claimloom.streaming.billing import stream_billing_totals
from claimloom.streaming.claims import stream_underwriter_feed
from claimloom.vocabulary import PERIOD
from tests.awkward_book import generate_edge_case_tables
from tests.small_book import FEBRUARY, JANUARY, UMR_X, make_claim_x, small_tables
from tests.support import (
    append_rows,
    assert_matches_sql,
    to_multiset,
    values,
    write_tables,
)

STREAMED_TABLES = {
    "stream_contract_status": "claims",
    "stream_daily_arrivals": "claims",
    "stream_underwriter_feed": "claims",
    "stream_bordereau_severity": "integrity_results",
    "stream_billing_totals": "billing",
    "stream_request_intake": "requests",
}


def delete_checkpoint_commit(output_dir, batch_id):
    """Delete a batch's checkpoint commit files to simulate a crash after the write but before Spark's commit."""
    commit_files = [
        *output_dir.glob(f"checkpoints/*/commits/{batch_id}"),
        *output_dir.glob(f"checkpoints/*/commits/.{batch_id}.crc"),
    ]
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()


@pytest.mark.parametrize(("name", "table"), STREAMED_TABLES.items())
def test_micro_batches_match_sql_after_replay_and_late_arriving_file(
    spark, tmp_path, monkeypatch, name, table
):
    monkeypatch.setattr(runner, "BYTES_PER_BATCH", 1)
    monkeypatch.setattr(upsert_table, "BATCHES_PER_COMPACTION", 2)
    job = discover_jobs()[name]
    tables = generate_edge_case_tables(seed=2)
    output_dir = tmp_path / "output"
    rows = tables[table]
    data_dir = write_tables(tmp_path / "data", **tables | {table: rows[0::3]})
    append_rows(data_dir, table, rows[1::3])
    assert_matches_sql(job(spark, data_dir, str(output_dir)), data_dir, name)

    delete_checkpoint_commit(output_dir, batch_id=1)
    old_timestamp = datetime(2001, 1, 1).timestamp()
    os.utime(append_rows(data_dir, table, rows[2::3]), (old_timestamp, old_timestamp))
    assert_matches_sql(job(spark, data_dir, str(output_dir)), data_dir, name)


def test_billing_totals_track_current_month_and_quarantine_incomplete_rows(
    spark, tmp_path, home
):
    data_dir = write_tables(tmp_path / "data", **small_tables())
    append_rows(data_dir, "billing", [{"umr": UMR_X, "amount": 7}])
    assert to_multiset(
        stream_billing_totals(spark, data_dir, home.root)
    ) == to_multiset([(UMR_X, 4, 20, 15, 40)])

    append_rows(data_dir, "claims", [make_claim_x(4, **{PERIOD: date(2024, 3, 31)})])
    assert to_multiset(
        stream_billing_totals(spark, data_dir, home.root)
    ) == to_multiset([(UMR_X, 4, 40, 35, 0)])
    assert values(spark.read.parquet(f"{home.root}/billing_set_aside"), "amount") == [7]


@pytest.mark.parametrize(
    "name", ["stream_underwriter_feed", "stream_bordereau_severity"]
)
def test_batch_with_non_adjacent_months_prunes_intermediate_partitions(
    spark, tmp_path, name
):
    job = discover_jobs()[name]
    output_dir = tmp_path / "output"
    data_dir = write_tables(tmp_path / "data", **small_tables())
    job(spark, data_dir, str(output_dir))

    # Temporarily corrupt February's files so that any read of that partition fails.
    february_backup = {
        file: file.read_bytes()
        for file in output_dir.rglob(f"*={FEBRUARY:%Y-%m}*/*.parquet")
    }
    assert february_backup
    for file in february_backup:
        file.write_bytes(b"not Parquet at all")
    periods = {4: JANUARY, 5: date(2024, 3, 31)}
    append_rows(
        data_dir,
        "claims",
        [
            make_claim_x(row_id, **{PERIOD: period})
            for row_id, period in periods.items()
        ],
    )
    append_rows(
        data_dir, "integrity_results", [{"data_row_id": row_id} for row_id in periods]
    )
    job(spark, data_dir, str(output_dir))

    for file, content in february_backup.items():
        file.write_bytes(content)
    assert_matches_sql(job(spark, data_dir, str(output_dir)), data_dir, name)


def test_feed_is_partitioned_by_underwriter(spark, awkward_dir, home):
    underwriters = set(
        values(stream_underwriter_feed(spark, awkward_dir, home.root), "underwriter")
    )
    feed_df = spark.read.parquet(f"{home.root}/underwriter_feed")
    partitions_df = feed_df.groupBy("folder").agg(
        collect_set("underwriter").alias("readers")
    )
    assert {"", "émile, fils/2"} < underwriters
    assert values(partitions_df, "readers") == [
        [underwriter] for underwriter in sorted(underwriters)
    ]
