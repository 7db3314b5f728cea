"""Tests for loading the reporting model and merging resubmitted claims."""

import re
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from claimloom import Dates, export_rows, load_model
from claimloom.jobs.exports.standing import BY_UMR
from claimloom.jobs.loading.reporting_model import load_reporting_model, open_model
from claimloom.jobs.loading.resubmissions import ClaimsTable
from claimloom.operators.batch import Batch
from claimloom.plans.export import get_export_claims
from claimloom.sources.jvm import SharedPath
from claimloom.sources.tables import (
    SCHEMAS,
    SchemaMismatchError,
    read_table,
    table_path,
)
from claimloom.vocabulary import PERIOD
from tests.small_book import JANUARY, make_claim_x, small_tables
from tests.support import (
    Stopped,
    assert_matches_sql,
    to_multiset,
    physical_plan,
    values,
    write_tables,
)


@pytest.mark.parametrize(
    ("spoil", "fault"),
    [
        (lambda table: table.drop_columns("amount"), "missing"),
        (
            lambda table: table.set_column(
                9, "amount", table["amount"].cast(pa.float64())
            ),
            "double",
        ),
    ],
)
def test_schema_mismatch_raises_before_any_write(spark, tmp_path, home, spoil, fault):
    data_dir = write_tables(tmp_path / "data", **small_tables())
    (file,) = Path(table_path(data_dir, "billing")).iterdir()
    pq.write_table(spoil(pq.read_table(file)), file)
    with pytest.raises(SchemaMismatchError, match=f"billing: amount .* is {fault}"):
        load_reporting_model(spark, data_dir, home.root)
    assert not SharedPath(spark, home.root).exists()


def test_reload_overwrites_model_and_reports_use_new_data(
    spark, small_dir, awkward_dir, home
):
    load_reporting_model(spark, small_dir, home.root)
    assert_matches_sql(
        load_reporting_model(spark, awkward_dir, home.root),
        awkward_dir,
        "load_reporting_model",
    )
    assert_matches_sql(
        export_rows(open_model(home.subfolder("model")), BY_UMR),
        awkward_dir,
        "export_by_umr",
    )


def test_export_from_stored_model_prunes_month_partitions(spark, small_dir, home):
    load_reporting_model(spark, small_dir, home.root)
    claims_df = get_export_claims(
        open_model(home.subfolder("model")),
        Batch.of(replace(BY_UMR, dates=Dates(periods=[JANUARY]))),
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*period_month#\d+ = 2024-01-01",
        physical_plan(claims_df),
    )
    assert values(claims_df, "id") == [1]


def test_merge_is_idempotent_and_independent_of_batching_and_order(
    spark, awkward_dir, home
):
    claims_df = load_model(spark, awkward_dir).claims
    bulk_table = ClaimsTable(home.subfolder("at_once"))
    incremental_table = ClaimsTable(home.subfolder("piecemeal"))
    bulk_table.merge(claims_df)
    for batch in (2, 0, 1, 0):
        incremental_table.merge(claims_df.where(col("id") % 3 == batch))
    assert bulk_table.read().columns == list(SCHEMAS["claims"])
    assert to_multiset(incremental_table.read()) == to_multiset(bulk_table.read())
    assert to_multiset(incremental_table.quarantined()) == to_multiset(
        bulk_table.quarantined()
    )


def test_merge_is_atomic_and_rewrites_only_affected_partitions(
    spark, tmp_path, home, monkeypatch
):
    rows = [
        make_claim_x(1, **{PERIOD: JANUARY}),
        make_claim_x(2),
        make_claim_x(3, claim_reference=None),
        make_claim_x(4, modified_on=datetime(2024, 4, 1)),
        make_claim_x(5, modified_on=None),
        make_claim_x(6, **{PERIOD: date(2024, 2, 28)}),
    ]
    claims_df = read_table(
        spark, write_tables(tmp_path / "data", claims=rows), "claims"
    )
    table = ClaimsTable(home)
    table.merge(claims_df.where("id <= 3"))

    def simulate_failure(_):
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(SharedPath, "touch", simulate_failure)
        table.merge(claims_df.where("id > 3"))
    assert values(table.read(), "id") == [1, 2]

    table.merge(claims_df.where("id > 3"))
    assert (values(table.read(), "id"), values(table.quarantined(), "id")) == (
        [1, 4, 6],
        [3],
    )
    assert values(home.read(), "id") == [4, 6]
    assert [path.rpartition("=")[2] for path in table.months.superseded()] == [
        "2024-02"
    ]

    table.merge(claims_df)
    assert len(home.versions()) == 2


def test_upsert_on_old_key_preserves_edited_row_under_new_key(spark, tmp_path, home):
    edited_row = make_claim_x(1, claim_reference="C9", modified_on=datetime(2024, 4, 1))
    table = ClaimsTable(home)
    for batch, row in enumerate([make_claim_x(1), edited_row, make_claim_x(2)]):
        table.merge(
            read_table(
                spark, write_tables(tmp_path / str(batch), claims=[row]), "claims"
            )
        )
    assert to_multiset(table.read().select("claim_reference", "id")) == to_multiset(
        [("C1", 2), ("C9", 1)]
    )
