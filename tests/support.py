"""Test helpers for writing small source tables and comparing results."""

from collections import Counter
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from claimloom.jobs.plain_sql import build_plain_sql
from claimloom.sources.tables import SCHEMAS, table_path

ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(18,6)": pa.decimal128(18, 6),
}


class Stopped(Exception):
    """Raised by a test to simulate a failure partway through a job."""


def write_tables(folder, **tables):
    """Write every source table from lists of dicts. Omitted tables are empty and omitted columns are null."""
    for name in SCHEMAS:
        append_rows(folder, name, tables.get(name, []))
    return str(folder)


def append_rows(folder, table, rows):
    """Append rows to a source table as a new Parquet file and return its path."""
    assert all(row.keys() <= SCHEMAS[table].keys() for row in rows)

    def build_column(name, data_type):
        column_values = [row.get(name) for row in rows]
        if data_type.startswith("decimal"):
            column_values = [
                None if value is None else Decimal(str(value))
                for value in column_values
            ]
        return pa.array(column_values, ARROW_TYPES[data_type])

    path = Path(table_path(folder, table)) / f"{uuid4().hex}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(
            {
                name: build_column(name, data_type)
                for name, data_type in SCHEMAS[table].items()
            }
        ),
        path,
    )
    return path


def to_multiset(rows):
    """Convert rows or a DataFrame to a multiset for order-independent comparison."""

    def normalize(value):
        if isinstance(value, list):
            return tuple(value)
        return round(value, 9) if isinstance(value, float) else value

    return Counter(
        tuple(map(normalize, row))
        for row in (rows.collect() if hasattr(rows, "collect") else rows)
    )


def values(df, column):
    """Return a column's values, sorted with nulls first."""
    return sorted(
        (row[column] for row in df.select(column).collect()),
        key=lambda value: (value is not None, value),
    )


def run_sql(data_dir, statement):
    """Run a SQL statement against the source tables in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df, data_dir, relation):
    """Assert that a DataFrame matches the reference SQL. Return the row count so tests can reject empty results."""
    columns, rows = run_sql(data_dir, build_plain_sql(relation))
    actual = to_multiset(df)
    expected = to_multiset(rows)
    assert df.columns == columns
    assert (
        actual == expected
    ), f"surplus {list(actual - expected)[:3]}, missing {list(expected - actual)[:3]}"
    return len(rows)


@contextmanager
def settings(spark, changed):
    """Override Spark SQL settings, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def executed_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return physical_plan(df).split("== Initial Plan ==")[0]


def stage_metrics(spark, func):
    """Call a function and return the metrics for each Spark stage it ran."""
    sc, job_group = spark.sparkContext, uuid4().hex
    previous_job_group = sc.getLocalProperty("spark.jobGroup.id")
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        func()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", previous_job_group)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
