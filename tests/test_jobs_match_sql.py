"""Check that every job with an exact result returns the same rows as its reference SQL."""

import re

import pytest

from claimloom.jobs.plain_sql import relations
from claimloom.jobs.registry import discover_jobs
from tests.support import assert_matches_sql, physical_plan

JOBS = discover_jobs()
JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if name in relations()]

# These jobs return a fixed set of rows, each with a count of 0 on empty input.
EMPTY_INPUT_ROW_COUNTS = {"severity_option_counts": 21, "load_reporting_model": 10}


# Matches Python UDFs, Cartesian or nested loop joins, and single-partition shuffles of anything but partial aggregates.
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    r"EvalPython|CartesianProduct|NestedLoopJoin|Exchange SinglePartition.*\n(?!.*partial_)"
)


@pytest.fixture
def computed_frames(spark, monkeypatch):
    """Capture the intermediate DataFrames that a job stages, checkpoints or writes."""
    captured_dfs, df_class = [], type(spark.range(0))
    write = df_class.write.fget
    checkpoint = df_class.checkpoint

    def spy_on(action):
        def wrapper(df):
            captured_dfs.append(df)
            return action(df)

        return wrapper

    monkeypatch.setattr(df_class, "write", property(spy_on(write)))
    monkeypatch.setattr(df_class, "checkpoint", spy_on(checkpoint))
    return captured_dfs


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_matches_sql_on_realistic_data(spark, sample_dir, name):
    assert assert_matches_sql(JOBS[name](spark, sample_dir), sample_dir, name) > 0


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_matches_sql_on_edge_cases_with_scalable_plans(
    spark, awkward_dir, computed_frames, name
):
    result_df = JOBS[name](spark, awkward_dir)
    assert_matches_sql(result_df, awkward_dir, name)
    for df in (*computed_frames, result_df):
        assert not UNSCALABLE_OPERATOR_PATTERN.search(physical_plan(df))


@pytest.mark.parametrize("name", JOBS)
def test_row_count_on_empty_tables(spark, empty_dir, name):
    assert len(JOBS[name](spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )


def test_plan_check_detects_global_window_and_cross_join(spark):
    df = spark.range(10, numPartitions=2)
    assert UNSCALABLE_OPERATOR_PATTERN.search(
        physical_plan(df.selectExpr("rank() OVER (ORDER BY id)"))
    )
    assert UNSCALABLE_OPERATOR_PATTERN.search(physical_plan(df.crossJoin(df)))
