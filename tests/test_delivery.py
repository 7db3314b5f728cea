"""Tests for export file delivery and incremental refresh."""

import csv
from datetime import date, datetime
from decimal import Decimal
from itertools import product
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit

from claimloom import StoredExport, read_export_files, write_export_files
from claimloom.jobs.exports.deliveries import refresh_export_files
from claimloom.plans import refresh
from claimloom.sources import delivery as deliveries
from tests.small_book import make_claim_x, make_claim_y, small_tables
from tests.support import (
    Stopped,
    assert_matches_sql,
    to_multiset,
    stage_metrics,
    values,
    write_tables,
)

ROW_SCHEMA = "period_folder string, group_folder string, file_name string, notes string, amount decimal(18,2), day date"

# Synthetic values that stress path sanitization and escaping in delimited text.
SIMILAR_LABELS = [None, "unnamed", "", " ", "a", "A", "a ", "é", "è", "a/b", "a_b"]
LABELS = [*SIMILAR_LABELS, "../../up", ".", "_x", "x=1", "*", "n" * 400]
CHARACTERS = ["", "a", " ", ",", '"', "\\", "\n", "\r", "\t", "#", "損", "🌀"]
SPECIAL_VALUES = [None, "null", "\\N", "\x00", "\N{BYTE ORDER MARK}"]
NOTES = [*SPECIAL_VALUES, "long " * 9000, *map("".join, product(CHARACTERS, repeat=3))]


def part_files(delivery_uri):
    return sorted(Path(urlparse(delivery_uri).path).rglob("part-*"))


@pytest.fixture(scope="module")
def hostile_rows(spark):
    label_rows = [("p", label, label, "x", None, None) for label in LABELS]
    note_rows = [
        ("p", "g", "f", note, Decimal("-0.50"), date(2024, 2, 29)) for note in NOTES
    ]
    return spark.createDataFrame(label_rows + note_rows, ROW_SCHEMA)


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_labels_and_values_round_trip(spark, hostile_rows, home, file_format):
    delivery_uri = write_export_files(hostile_rows, home, file_format)
    assert to_multiset(
        read_export_files(spark, delivery_uri, hostile_rows.schema, file_format)
    ) == to_multiset(hostile_rows)


def test_files_have_unique_paths_and_are_standard_csv(hostile_rows, home):
    delivery_uri = write_export_files(hostile_rows, home)
    paths, notes = set(), []
    for part in part_files(delivery_uri):
        period, group, file, _ = part.relative_to(urlparse(delivery_uri).path).parts
        paths.add(f"{period}/{group}/{file}".lower())
        with part.open(newline="", encoding="utf-8") as csv_file:
            notes += [row["notes"] for row in csv.DictReader(csv_file)]
    assert len(paths) == len(LABELS) + 1
    assert sorted(notes) == sorted(["x"] * len(LABELS) + [note or "" for note in NOTES])


def test_mounted_delivery_matches_spark_writer_without_sidecar_files(
    hostile_rows, home, monkeypatch
):
    def read_partition_lines(delivery_uri):
        parts = part_files(delivery_uri)
        return {
            (part.parts[-4:-1], line)
            for part in parts
            for line in part.read_bytes().split(b"\n")
        }

    df = hostile_rows.select(
        col("notes").alias("first"), "*", col("notes").alias("last")
    )
    mounted_uri = write_export_files(df, home)
    assert all(
        file.name.startswith("part-")
        for part in part_files(mounted_uri)
        for file in part.parent.iterdir()
    )
    monkeypatch.setattr(deliveries, "MOUNTED", "elsewhere:")
    assert read_partition_lines(mounted_uri) == read_partition_lines(
        write_export_files(df, home)
    )


def test_large_file_is_written_by_multiple_tasks(spark, home):
    labels = {
        label: lit("one") for label in ("period_folder", "group_folder", "file_name")
    }
    parts = part_files(
        write_export_files(spark.range(20_000).withColumns(labels), home)
    )
    assert len({part.parent for part in parts}) == 1
    assert len(parts) == 8


def test_part_size_and_name_length_are_configurable(spark, home):
    labels = {
        label: lit("a long label")
        for label in ("period_folder", "group_folder", "file_name")
    }
    df = spark.range(5).withColumns(labels).drop("id")
    parts = part_files(write_export_files(df, home, rows_per_part=2, readable_length=6))
    assert len(parts) == 3 and parts[0].parent.name.startswith("file=a_long~")


def test_new_delivery_replaces_previous_delivery(spark, hostile_rows, home):
    write_export_files(hostile_rows, home)
    write_export_files(hostile_rows.where(col("file_name") == "a"), home)
    assert values(
        read_export_files(spark, home.current(), hostile_rows.schema), "file_name"
    ) == ["a"]


def test_refresh_delivers_only_changed_files_and_resumes_after_failure(
    spark, tmp_path, home, monkeypatch
):
    late_fields = {"modified_on": datetime(2025, 2, 1)}
    tables = small_tables()
    tables["claims"] += [
        make_claim_y(4, **late_fields),
        make_claim_x(5, **late_fields, total_incurred=120),
        make_claim_x(6, **late_fields, reporting_period_end_date=date(2024, 3, 31)),
    ]
    data_dir = write_tables(tmp_path / "data", **tables)
    table = StoredExport(home, "by_umr_refreshed").table

    def simulate_failure(*_, **__):
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(refresh, "write_export_files", simulate_failure)
        refresh_export_files(spark, data_dir, home.root)
    assert spark.table(table).count() == 3

    for _ in ("the resumed run", "a needless repeat"):
        changes_df = refresh_export_files(spark, data_dir, home.root).drop(
            "period_folder"
        )
        assert to_multiset(changes_df) == to_multiset(
            [
                ("North-B0001X-(RptDate-2024-02-29)", "changed", 1, 2, 2),
                ("North-B0001X-(RptDate-2024-03-31)", "added", 0, 1, 3),
            ]
        )
        resent_df = read_export_files(
            spark, home.subfolder("resent/files").current(), spark.table(table).schema
        )
        assert to_multiset(resent_df) == to_multiset(
            spark.table(table).where(col("file_number").isin(2, 3))
        )
        parts = part_files(home.subfolder("resent/files").current())
        names_by_part = sorted(
            [row["file_name"] for row in csv.DictReader(part.read_text().splitlines())]
            for part in parts
        )
        assert (
            all(len(set(names)) == 1 for names in names_by_part)
            and len({part.parent for part in parts}) == 2
        )
    assert_matches_sql(spark.table(table), data_dir, "export_by_umr")


def test_file_numbers_and_current_month_share_one_scan_per_export(spark, tmp_path):
    claims = [
        make_claim_x(row_id, claim_reference=f"C{row_id}") for row_id in range(2000)
    ]
    late_claim = make_claim_x(
        2000, claim_reference="late", modified_on=datetime(2025, 2, 1)
    )
    data_dir = write_tables(
        tmp_path, **small_tables() | {"claims": [*claims, late_claim]}
    )
    stages = stage_metrics(spark, lambda: refresh_export_files(spark, data_dir))
    # Five scans per export (label, number, bill, store, compare), plus two for the delivery (sample, write).
    assert sum(stage.inputRecords() for stage in stages) // len(claims) == 2 * 5 + 2


def test_refresh_handles_duplicates_null_dates_and_null_file_names(
    spark, tmp_path, home
):
    late_fields = {"modified_on": datetime(2025, 2, 1)}
    tables = small_tables()
    # Initially only the row with null dates has no file name, and it must not consume a file number.
    tables["claims"] = [
        make_claim_x(1),
        make_claim_x(1),
        make_claim_x(2, modified_on=None, reporting_period_end_date=None),
        make_claim_x(3, **late_fields),
        make_claim_x(4, **late_fields, coverholder_name=None),
        make_claim_x(5, **late_fields, unique_market_reference_umr=None),
    ]
    data_dir = write_tables(tmp_path / "data", **tables)
    target = StoredExport(home, "by_umr_refreshed")
    changes_df = refresh_export_files(spark, data_dir, home.root)
    assert to_multiset(changes_df) == to_multiset(
        [("RptDate-2024-02-29", None, "added", 0, 2, 1)]
    )
    assert values(target.resume("before-2025-02-01"), "file_number") == [1]
    assert_matches_sql(spark.table(target.table), data_dir, "export_by_umr")


def test_missing_file_is_reported_as_removed(spark):
    schema = "file_number long, period_folder string, file_name string, current_month_sum int, previous_month_sum int"
    previous_df = spark.createDataFrame(
        [(1, "p", None, 0, 0), (2, "p", "kept", 0, 0)], schema
    )
    current_df = spark.createDataFrame([(1, "p", "kept", 5, 5)], schema)
    assert to_multiset(
        refresh.find_changed_files(previous_df, current_df)
    ) == to_multiset([("p", None, "removed", 1, 0, None)])
