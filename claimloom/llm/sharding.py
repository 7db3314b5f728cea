"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, SODA 2018).

Every shard has many virtual nodes on a hash ring. Rows are assigned in ring order, each to the first node clockwise
from its key whose shard has spare capacity. No shard exceeds its capacity, and adding a shard moves few rows.

All rows between two adjacent nodes probe the same sequence of nodes. The assignment can therefore be planned from one
row count per ring segment (the `stretch` column), and the rows themselves are shuffled only once.
"""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    floor,
    format_string,
    get,
    lit,
    shiftright,
    when,
    xxhash64,
)

from claimloom.functions.constants import constant_array, constant_table
from claimloom.llm.expressions import bind
from claimloom.llm.frames import ROW_COLUMN, unpack_columns, pack_columns
from claimloom.operators.ranking import number_in_groups

# The ring is split at every node, and also uniformly into about this many segments per shuffle partition.
RING_SEGMENTS_PER_PARTITION = 4
# A segment with at most this many rows is never worth splitting across tasks.
MIN_SKEWED_ROWS = 1000


def assign_shards(
    df: DataFrame,
    shards: int,
    key: str = "doc_id",
    tie_breakers: Sequence[str] = (),
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Assign each row a zero-based `shard` and a consecutive, zero-based `slot` within that shard.

    `slack` is the total spare capacity as a fraction of the row count. With zero slack, shard sizes differ by at most
    one. With more, fewer rows overflow and fewer move when a shard is added.

    Null is treated as a regular key. Rows with equal keys, including duplicate rows, are assigned consecutively in an
    order determined by `tie_breakers`, and overflow like any other rows. Empty input returns no rows. Other columns
    pass through unread, except that existing `shard` and `slot` columns are replaced.
    """
    if shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "Sharding needs at least one shard, at least one virtual node and no negative slack"
        )
    spark = df.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    node_positions, node_shards = zip(*ring_nodes(spark, shards, virtual_nodes))

    uniform_bucket = shiftright(
        "position", 64 - (num_partitions * RING_SEGMENTS_PER_PARTITION).bit_length()
    )
    ring_df = (
        pack_columns(df)
        .withColumn("position", ring_position(col(ROW_COLUMN)[key]))
        .withColumn("node", _count_nodes_before(col("position"), node_positions))
        .withColumn("stretch", col("node") + uniform_bucket)
        .withColumn(
            "tie", xxhash64(lit(0), *(col(ROW_COLUMN)[name] for name in tie_breakers))
        )
    )
    # The collected counts and the assignment plan are bounded by the number of nodes and partitions, not of rows.
    segments = sorted(
        ring_df.groupBy("stretch", "node").agg(F.count("*").alias("size")).collect()
    )
    total_rows = sum(segment.size for segment in segments)
    base_capacity, remainder = divmod(
        total_rows + math.ceil(total_rows * slack), shards
    )
    slot_ranges = _allocate_slot_ranges(
        segments,
        node_shards,
        [base_capacity + (shard < remainder) for shard in range(shards)],
    )
    plan = constant_table(
        spark,
        slot_ranges,
        stretch="long",
        first="long",
        last="long",
        shard="int",
        first_slot="long",
    )

    skewed_segments = [
        segment.stretch
        for segment in segments
        if segment.size > max(MIN_SKEWED_ROWS, 2 * total_rows / num_partitions)
    ]
    assigned = _with_segment_row_numbers(ring_df, skewed_segments).join(
        broadcast(plan), "stretch"
    )
    assigned = assigned.where(col("turn").between(col("first"), col("last")))
    return unpack_columns(
        assigned.withColumn("slot", col("first_slot") + col("turn") - col("first")),
        "shard",
        "slot",
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the result of `assign_shards` to a new directory as Parquet, partitioned by shard."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def ring_position(key: Column) -> Column:
    """Hash a key to its ring position. The result depends on the key's string value, not its type."""
    return xxhash64(key.cast("string"))


def ring_nodes(spark: SparkSession, shards: int, virtual_nodes: int) -> list[Row]:
    """Return each node's position and shard in ring order. A shard's nodes are independent of the shard count."""
    shard = floor(col("id") / virtual_nodes)
    replica = col("id") % virtual_nodes
    position = ring_position(format_string("shard %d node %d", shard, replica))
    return sorted(
        spark.range(0, shards * virtual_nodes, 1, 1).select(position, shard).collect()
    )


def _count_nodes_before(position: Column, node_positions: Sequence[int]) -> Column:
    """Count the nodes before a position by binary search. The count is the index of the next node clockwise."""
    nodes = constant_array(node_positions, "long")
    strides = constant_array(
        (1 << bit for bit in reversed(range(len(node_positions).bit_length()))), "int"
    )

    def binary_search(target: Column) -> Column:
        def advance(count: Column, stride: Column) -> Column:
            return when(
                get(nodes, count + stride - 1) < target, count + stride
            ).otherwise(count)

        return aggregate(strides, lit(0), advance)

    return bind(position, binary_search)


def _allocate_slot_ranges(
    segments: list[Row], node_shards: Sequence[int], capacities: list[int]
) -> Iterator[tuple]:
    """Allocate each segment's rows to shards, yielding (segment, first row, last row, shard, first slot) ranges."""
    loads = [0] * len(capacities)
    for segment, node, size in segments:
        num_assigned = 0
        while num_assigned < size:
            shard = node_shards[node % len(node_shards)]
            if range_size := min(size - num_assigned, capacities[shard] - loads[shard]):
                yield segment, num_assigned + 1, num_assigned + range_size, shard, loads[
                    shard
                ]
                num_assigned += range_size
                loads[shard] += range_size
            node += 1


def _with_segment_row_numbers(
    ring_df: DataFrame, skewed_segments: list[int]
) -> DataFrame:
    """Number each segment's rows in ring order. Segments skewed by a hot key are sorted across multiple tasks."""
    order_by = ["position", "tie"]
    row_number = (
        F.row_number()
        .over(Window.partitionBy("stretch").orderBy(*order_by))
        .cast("long")
    )
    if not skewed_segments:
        return ring_df.withColumn("turn", row_number)
    is_skewed = col("stretch").isin(skewed_segments)
    skewed_df = number_in_groups(
        ring_df.where(is_skewed), ["stretch"], order_by, "turn"
    )
    return (
        ring_df.where(~is_skewed).withColumn("turn", row_number).unionByName(skewed_df)
    )
