"""Tests for the properties that let query plans scale to data volumes too large to test directly."""

import re
from dataclasses import replace
from datetime import date
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from claimloom import (
    Caller,
    Dates,
    ExportRequest,
    Selection,
    SeverityFilter,
    StoredExport,
    load_model,
    run_export,
)
from claimloom.jobs.exports.standing import BY_UMR
from claimloom.operators.batch import Batch
from claimloom.operators.joins import join_lookup
from claimloom.operators.ranking import number_rows, top_per_group
from claimloom.plans.export import get_export_claims, get_labelled_claims
from claimloom.sources.catalogue import EXPORTABLE_COLUMNS
from claimloom.sources.scratch import get_scratch_root
from tests.small_book import FEBRUARY, UMR_X
from tests.support import to_multiset, executed_plan, physical_plan, settings, values

BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Make Spark plan a few megabytes of test data as it would terabytes.
LARGE_SCALE_SETTINGS = {
    BROADCAST_THRESHOLD_SETTING: "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
    return spark.range(150_000, numPartitions=8).select(
        key.alias("key"), xxhash64("id").alias("payload")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_applies_between_aggregations_on_join_key(spark, hot_rows, how):
    with settings(spark, {**LARGE_SCALE_SETTINGS, SHUFFLE_PARTITIONS_SETTING: "32"}):
        lookup_df = spark.range(10_000).groupBy((col("id") % 5000).alias("key")).count()
        joined_df = join_lookup(hot_rows, lookup_df, ["key"], how)
        plan = executed_plan(joined_df.groupBy("key").max())
    assert "skew=true" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_spreads_hot_and_null_keys_without_changing_the_result(
    spark, hot_rows, how
):
    skewed_df = hot_rows.withColumn("key", when(col("payload") % 4 != 0, col("key")))
    lookup_df = spark.range(8000).select(
        (col("id") % 4000).alias("key"), col("id").alias("value")
    )
    with settings(
        spark,
        {
            **LARGE_SCALE_SETTINGS,
            SHUFFLE_PARTITIONS_SETTING: "64",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = join_lookup(
            skewed_df, lookup_df, ["key"], how, skewed_like=skewed_df
        )
        partition_counts_df = (
            joined_df.where(coalesce("key", lit(0)) == 0)
            .groupBy("key", spark_partition_id())
            .count()
        )
        largest_share_df = partition_counts_df.groupBy("key").agg(
            (F.max("count") / F.sum("count")).alias("largest_share")
        )
        assert max(values(largest_share_df, "largest_share")) < 0.25
        assert to_multiset(joined_df) == to_multiset(
            skewed_df.join(lookup_df, "key", how)
        )


@pytest.mark.parametrize(
    ("kept_keys", "is_broadcast"), [(10, True), (1_000_000, False)]
)
def test_filtered_lookup_is_broadcast_only_if_actual_size_is_below_threshold(
    spark, hot_rows, kept_keys, is_broadcast
):
    with settings(spark, {BROADCAST_THRESHOLD_SETTING: "100k"}):
        lookup_df = spark.range(1_000_000).where(col("id") < kept_keys)
        assert (
            "Broadcast"
            in executed_plan(join_lookup(hot_rows, lookup_df, {"id": "key"}).limit(1))
        ) == is_broadcast


def test_model_is_reusable_after_report_cleans_up_staged_data(spark, small_dir, home):
    model = load_model(spark, small_dir)
    target = StoredExport(home, "twice")
    with settings(spark, {BROADCAST_THRESHOLD_SETTING: "1"}):
        assert to_multiset(run_export(model, BY_UMR, target)) == to_multiset(
            run_export(model, BY_UMR, target)
        )


def test_row_numbers_are_consecutive_across_partitions_and_restart_per_request(spark):
    rng = Random(11)
    rows = [
        (rng.choice([-4, 7, 7, 7, 9]), value)
        for value in rng.sample(range(100_000), 3000)
    ]
    requests = Batch(dict.fromkeys([9, -4, 8, 7]))
    with settings(spark, LARGE_SCALE_SETTINGS):
        df = spark.createDataFrame(rows, "request_id long, value long")
        numbered_df, totals = number_rows(df, requests, [desc("value")], "number")
    expected = {
        key: sorted(
            (value for request_id, value in rows if request_id == key), reverse=True
        )
        for key in requests.by_id
    }
    assert numbered_df.rdd.getNumPartitions() == 8
    assert to_multiset(numbered_df) == to_multiset(
        (key, value, n)
        for key, sorted_values in expected.items()
        for n, value in enumerate(sorted_values, 1)
    )
    assert totals.by_id == {
        key: len(sorted_values) for key, sorted_values in expected.items()
    }


def test_top_per_group_applies_partial_limit_before_shuffle(hot_rows):
    plan = executed_plan(top_per_group(hot_rows, ["key"], [desc("payload")], 2))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_export_prunes_columns_and_pushes_down_period_filter(spark, sample_dir):
    request = ExportRequest(
        Caller("admin"), ["notes"], dates=Dates(periods=[date(2024, 1, 31)])
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = executed_plan(
            get_export_claims(load_model(spark, sample_dir), Batch.of(request)).select(
                "notes"
            )
        )
    (scan,) = (line for line in plan.splitlines() if "claims.parquet" in line)
    assert "EqualTo(reporting_period_end_date,2024-01-31)" in scan
    assert scan.endswith(
        "struct<umr_risk_cat_section:string,reporting_period_end_date:date,notes:string>"
    )


FEBRUARY_REQUEST = replace(BY_UMR, dates=Dates(periods=[FEBRUARY]))
NON_CRITICAL_FILTER = SeverityFilter(["notes"], critical=0, non_critical=1)
SYNDICATE_CALLER = Caller("Underwriter", ["Syn A"])


def operators_above_claims_scan(df):
    """Return the physical plan above the claims scan, last operator first. Claims are the streamed side of every join."""
    return physical_plan(df).partition("FileScan")[0]


def test_wide_single_contract_export_filters_claims_without_shuffle(small_model):
    request = replace(
        BY_UMR, columns=EXPORTABLE_COLUMNS, selection=Selection(umrs=[UMR_X])
    )
    operators = operators_above_claims_scan(
        get_labelled_claims(small_model, Batch.of(request))
    )
    assert "umr_risk_cat_section" in operators and "Exchange" not in operators


def count_plan_column_references(df):
    """Count the column references in the analyzed plan."""
    return df._jdf.queryExecution().analyzed().toString().count("#")


def test_batch_export_plan_size_does_not_grow_with_request_count(small_model):
    def count_references_for_batch(request_count):
        requests = (
            replace(
                BY_UMR,
                caller=Caller("TPA", [f"handler {n}"]),
                selection=Selection(umrs=[f"B{n}"]),
                dates=Dates(period_range=[date(2000 + n, 1, 1), date(2000 + n, 6, 30)]),
            )
            for n in range(request_count)
        )
        return count_plan_column_references(
            get_labelled_claims(small_model, Batch.of(*requests)).select(
                "id", "file_name"
            )
        )

    assert count_references_for_batch(60) == count_references_for_batch(3)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
