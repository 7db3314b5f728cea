"""Tests for the broadcasts, shuffles and task parallelism of jobs as their input tables grow."""

from uuid import uuid4

import pytest
from pyspark.sql.functions import col, lit, nullif

from claimloom import Dates, export_rows, load_model
from claimloom.jobs.exports.distribution import export_to_every_party
from claimloom.jobs.exports.merge_losses import export_merge_losses
from claimloom.jobs.exports.previews import file_manifest_by_mode
from claimloom.jobs.exports.standing import BY_UMR, export_by_contract
from claimloom.jobs.loading.reporting_model import build_load_report
from claimloom.jobs.loading.resubmissions import (
    get_latest_claims,
    merge_claim_resubmissions,
)
from claimloom.operators.batch import Batch
from claimloom.operators.claims import filter_claims_in_scope
from claimloom.operators.joins import join_distinct
from claimloom.sources import parallelism
from claimloom.sources.jvm import estimate_input_bytes
from tests.small_book import make_claim_x
from tests.support import (
    Stopped,
    assert_matches_sql,
    to_multiset,
    executed_plan,
    physical_plan,
    settings,
    values,
    write_tables,
)


def test_load_report_does_not_broadcast_claim_ids(small_model):
    joins = [
        line
        for line in physical_plan(build_load_report(small_model)).splitlines()
        if "Join [data_row_id" in line
    ]
    assert joins and all("SortMergeJoin" in line for line in joins)


@pytest.fixture
def most_tasks(spark, small_dir, small_model, monkeypatch):
    """Yield a job runner that simulates claims too large for one partition and returns the maximum tasks per stage."""
    monkeypatch.setattr(
        parallelism,
        "TASK_BYTES",
        estimate_input_bytes(small_model.claims) // 2,
        raising=False,
    )
    sc, job_group = spark.sparkContext, uuid4().hex
    single_partition_conf = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }

    def run(job):
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        with settings(spark, single_partition_conf):
            assert assert_matches_sql(job(spark, small_dir), small_dir, job.__name__)
        tracker = sc.statusTracker()
        stage_ids = (
            stage_id
            for job_id in tracker.getJobIdsForGroup(job_group)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        )
        return max(
            stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
        )

    yield run
    sc.setLocalProperty("spark.jobGroup.id", None)


def test_party_export_parallelism_scales_with_input_size(most_tasks):
    assert most_tasks(export_to_every_party) >= 8


def test_bounded_tasks_restores_session_conf_after_failure(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(Stopped), parallelism.bounded_tasks(spark.range(2**30), 2):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "256"
        raise Stopped
    assert spark.conf.getAll == original_conf


def test_unknown_input_size_keeps_session_shuffle_partitions(spark):
    with parallelism.bounded_tasks(spark.sparkContext.emptyRDD().toDF("id long"), 2):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def get_first_table_shuffles(df):
    """Return the Exchange nodes above the first table scan in the executed plan, in reverse execution order."""
    plan_above_scan = executed_plan(df).partition("Scan")[0].partition("Range")[0]
    return [line for line in plan_above_scan.splitlines() if "Exchange" in line]


def test_export_joins_billing_and_deduplicates_in_one_shuffle(spark, small_model):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert len(get_first_table_shuffles(export_rows(small_model, BY_UMR))) == 1


@pytest.mark.parametrize("limit", ["-1", "10m"])
def test_join_distinct_deduplicates_skewed_keys_across_detail_values(spark, limit):
    def build_detail_column(id_col):
        return nullif(id_col % 3, lit(0)).alias("detail")

    id_col = col("id")
    skewed_df = spark.range(30_000).select(
        (id_col % 2).alias("key"),
        (id_col % 500).alias("value"),
        build_detail_column(id_col),
    )
    lookup_df = spark.range(5).select(
        (id_col % 2).alias("key"),
        (id_col == 4).alias("figure"),
        build_detail_column(id_col),
    )
    expected = [(value % 2, value, False) for value in range(500)] + [
        (0, value, True) for value in range(0, 500, 2)
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        joined_df = join_distinct(skewed_df, lookup_df, ["key"], "detail")
        assert (
            to_multiset(joined_df) == to_multiset(expected)
            and len(get_first_table_shuffles(joined_df)) == 1
        )


def test_in_scope_claims_are_not_shuffled_when_scope_exceeds_broadcast_threshold(spark):
    keys = [(row_id, f"K{row_id}" if row_id % 100 else None) for row_id in range(3000)]
    claims_df = spark.createDataFrame(keys, "id long, umr_risk_cat_section string")
    contracts_df = spark.range(50, 4000).selectExpr(
        "0L AS request_id", "concat('K', id) AS umr_rc_cc_sn"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        in_scope_df = filter_claims_in_scope(claims_df, contracts_df, Batch.of(Dates()))
        assert not get_first_table_shuffles(in_scope_df)
        assert to_multiset(in_scope_df) == to_multiset(
            (row_id, key, 0) for row_id, key in keys if key and row_id >= 50
        )


def test_wide_export_parallelism_scales_with_input_size(most_tasks):
    assert most_tasks(export_by_contract) >= 8


def test_latest_claims_are_not_shuffled_when_superseded_rows_exceed_broadcast_threshold(
    spark, tmp_path
):
    rows = [
        make_claim_x(row_id, claim_reference=f"C{row_id % 1500}", modified_on=None)
        for row_id in range(2000)
    ]
    claims_df = load_model(spark, write_tables(tmp_path, claims=rows)).claims
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        latest_df = get_latest_claims(claims_df).select("id")
        assert not get_first_table_shuffles(latest_df)
        assert values(latest_df, "id") == list(range(500, 2000))


def test_merge_losses_parallelism_scales_with_input_size(most_tasks):
    assert most_tasks(export_merge_losses) >= 8


def test_resubmission_merge_parallelism_scales_with_input_size(most_tasks, monkeypatch):
    # Without this override, a batch this small would be split across the cores anyway.
    monkeypatch.setattr(parallelism, "SMALLEST_SPLIT_BYTES", 0)
    assert most_tasks(merge_claim_resubmissions) >= 7


def test_restrict_does_not_partition_by_request_id(spark):
    requests = Batch.of("some", "others", "all")
    fanned_out_df = requests.fan_out(
        spark.createDataFrame([("a",), ("b",), (None,)], "key string")
    )
    allowed_df = spark.createDataFrame(
        [(0, "a"), (0, "a"), (1, "a"), (1, "b"), (1, None)],
        "request_id long, key string",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        restricted_df = requests.where(lambda request: request != "all").restrict(
            fanned_out_df, allowed_df, {"key": "key"}
        )
        (shuffle,) = get_first_table_shuffles(restricted_df)
    assert "request_id" not in shuffle
    assert to_multiset(restricted_df) == to_multiset(
        [("a", 0), ("a", 1), ("b", 1), ("a", 2), ("b", 2), (None, 2)]
    )


def test_file_manifest_parallelism_scales_with_input_size(most_tasks):
    assert most_tasks(file_manifest_by_mode) >= 8
