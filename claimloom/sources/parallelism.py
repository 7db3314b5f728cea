"""Helpers for tuning parallelism and task size."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from claimloom.sources.jvm import estimate_input_bytes, get_target_task_bytes

# Spark's default minimum file split size.
SMALLEST_SPLIT_BYTES = 4 * 1024**2
# Maximum input bytes per task when rows are narrow.
TASK_BYTES = 64 * 1024**2
# The `bounded_tasks` weight for sorting full-width claims rows.
FULL_ROW_WEIGHT = 4
# The size Spark reports for a source without statistics, such as a JDBC table.
UNKNOWN_BYTES = 2**63 - 1


def ensure_min_parallelism(table: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a table that is too small to yield one split per core, ahead of expensive per-row work.

    Larger tables are returned unchanged, without a shuffle.
    """
    num_cores = table.sparkSession.sparkContext.defaultParallelism
    return (
        table.repartition(num_cores, unique_key)
        if estimate_input_bytes(table) < num_cores * SMALLEST_SPLIT_BYTES
        else table
    )


@contextmanager
def bounded_tasks(table: DataFrame, weight: int) -> Iterator[None]:
    """Temporarily cap task size, so that a larger table produces more tasks rather than larger ones.

    Spark sizes tasks by compressed bytes and never exceeds the session's shuffle partition count. That is too coarse
    for wide or replicated rows, so `weight` gives the expansion factor. The session config is overridden only inside
    the block, so it applies to actions run there, not to DataFrames that are defined there and evaluated later.
    """
    spark = table.sparkSession
    input_bytes = estimate_input_bytes(table)
    partition_bytes = min(
        max(TASK_BYTES // weight, 2 * SMALLEST_SPLIT_BYTES),
        get_target_task_bytes(spark),
    )
    num_tasks = input_bytes * weight // TASK_BYTES if input_bytes < UNKNOWN_BYTES else 0
    conf_overrides = {
        "spark.sql.files.maxPartitionBytes": partition_bytes,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_bytes,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 2
        * partition_bytes,
        "spark.sql.shuffle.partitions": max(
            num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))
        ),
    }
    previous_conf = {name: spark.conf.get(name, None) for name in conf_overrides}
    for name, value in conf_overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def repartition_for_write(rows: DataFrame, *partition_columns: str) -> DataFrame:
    """Repartition rows for a write that is partitioned by `partition_columns`.

    Range partitioning keeps small output partitions together, while the trailing hash spreads large ones across tasks.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionByRange(
        num_partitions, *partition_columns, xxhash64(*rows.columns)
    )
