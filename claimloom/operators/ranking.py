"""Rank and number rows without shuffling an entire table or group to a single task."""

from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    max_by,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from claimloom.functions.constants import constant_array
from claimloom.operators.batch import REQUEST_ID, Batch
from claimloom.operators.joins import join_lookup
from claimloom.sources.scratch import checkpoint, stage

# monotonically_increasing_id() stores the row offset in the lower 33 bits and the partition ID in the upper bits.
ROW_OFFSET_BITS = 33


class NumberedRows(NamedTuple):
    """Numbered rows and the row count for each request."""

    rows: DataFrame
    totals: Batch[int]


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by `order_by` ascending with nulls first.

    Partial aggregation reduces each key to one row per input partition before the shuffle, even for hot keys.
    """
    value_cols = [name for name in df.columns if name not in keys]
    last_row = max_by(struct(*value_cols), struct(*order_by))
    return (
        df.groupBy(*keys)
        .agg(last_row.alias("_last"))
        .select(*keys, "_last.*")
        .select(*df.columns)
    )


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group with a 1-based `position` column.

    Up to `windowGroupLimitThreshold`, Spark applies the limit per input partition before the shuffle. Above it, a
    window would sort an entire group in one task, so the rows are numbered with a distributed sort instead.
    """
    if limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        numbered_df = df.withColumn(
            "position",
            F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by)),
        )
    else:
        numbered_df = number_in_groups(df, group_by, order_by, "position")
    return numbered_df.where(col("position") <= limit).withColumn(
        "position", col("position").cast("int")
    )


def number_in_groups(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Assign 1-based row numbers per group, scaling to any group count or size. Null keys form their own group.

    Rows are sorted across partitions and staged. The global row number is the partition's offset plus the row's
    position within it, so only one count per partition is collected. Ties are broken by source partition ID, which
    lets the sort spread many identical rows across partitions.
    """
    sorted_df = df.withColumn(output_col, spark_partition_id()).orderBy(
        *group_by, *order_by, output_col
    )
    sorted_df = stage(sorted_df.withColumn(output_col, monotonically_increasing_id()))
    partition = shiftright(output_col, ROW_OFFSET_BITS).cast("int")
    counts = Counter(dict(sorted_df.groupBy(partition).count().collect()))
    offsets = constant_array(
        _starts(counts, range(max(counts, default=0) + 1)).values(), "long"
    )
    numbered_df = sorted_df.withColumn(
        output_col, offsets[partition] + col(output_col) % (1 << ROW_OFFSET_BITS) + 1
    )
    if not group_by:
        return numbered_df
    group_starts_df = numbered_df.groupBy(struct(*group_by).alias("_group")).agg(
        F.min(output_col).alias("_first")
    )
    numbered_df = join_lookup(
        numbered_df, group_starts_df, {"_group": struct(*group_by)}
    )
    return numbered_df.withColumn(output_col, col(output_col) - col("_first") + 1).drop(
        "_first"
    )


def number_rows(
    df: DataFrame, requests: Batch, order_by: Sequence[Column | str], output_col: str
) -> NumberedRows:
    """Assign 1-based row numbers per request. `order_by` must not produce ties.

    Rows are sorted across partitions and checkpointed. Row numbers are derived from the partition's offset plus the
    row's position within it, so only one count per partition and request is collected.
    """
    sorted_df = checkpoint(
        df.orderBy(REQUEST_ID, *order_by).withColumn(
            output_col, monotonically_increasing_id()
        )
    )
    partition = shiftright(output_col, ROW_OFFSET_BITS).cast("int")
    partition_counts = Counter()
    request_counts = Counter()
    for partition_id, request_id, row_count in (
        sorted_df.groupBy(partition, REQUEST_ID).count().collect()
    ):
        partition_counts[partition_id] += row_count
        request_counts[request_id] += row_count

    partition_offsets = _starts(
        partition_counts, range(max(partition_counts, default=0) + 1)
    )
    request_offsets = _starts(request_counts, sorted(requests.by_id))
    partition_offset = constant_array(partition_offsets.values(), "long")[partition]
    position_in_partition = col(output_col) % (1 << ROW_OFFSET_BITS) + 1
    row_number = (
        partition_offset
        + position_in_partition
        - Batch(request_offsets).as_column("long")
    )
    totals = Batch(
        {request_id: request_counts[request_id] for request_id in requests.by_id}
    )
    return NumberedRows(sorted_df.withColumn(output_col, row_number), totals)


def _starts(counts: Counter, ordered_keys: Iterable[int]) -> dict[int, int]:
    """Return each key's start offset: the sum of the counts of all preceding keys."""
    keys = list(ordered_keys)
    return dict(zip(keys, accumulate((counts[key] for key in keys), initial=0)))
