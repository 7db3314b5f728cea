"""Test that shards are balanced, slots are contiguous, and adding a shard reassigns few rows."""

from bisect import bisect_left
from collections import Counter
from itertools import count

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from claimloom.llm.sharding import (
    assign_shards,
    ring_nodes,
    ring_position,
    write_shards,
)
from tests.llm.corpus import assert_passed_through, documents, edge_case_rows
from tests.support import to_multiset, executed_plan, settings


def assert_balanced_and_contiguous(rows, num_shards):
    loads = Counter(row.shard for row in rows)
    assert max(loads.values()) - min(loads[shard] for shard in range(num_shards)) <= 1
    assert to_multiset((row.shard, row.slot) for row in rows) == to_multiset(
        (s, slot) for s in loads for slot in range(loads[s])
    )


def test_matches_sequential_shard_assignment(spark):
    keys_df = spark.range(500).toDF("doc_id")
    positions, node_shards = zip(*ring_nodes(spark, shards=7, virtual_nodes=5))
    loads, expected = Counter(), []
    for position, key in sorted(
        keys_df.select(ring_position(col("doc_id")), "doc_id").collect()
    ):
        candidate_shards = (
            node_shards[node % len(node_shards)]
            for node in count(bisect_left(positions, position))
        )
        shard = next(
            shard for shard in candidate_shards if loads[shard] < 71 + (shard < 3)
        )
        expected.append((key, shard, loads[shard]))
        loads[shard] += 1

    for partitions in ("1", "50"):
        with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
            assert to_multiset(
                assign_shards(keys_df, 7, virtual_nodes=5)
            ) == to_multiset(expected)


@pytest.mark.parametrize(("slack", "most_moved"), [(0.0, 0.1), (0.25, 0.035)])
def test_adding_shard_reassigns_few_rows(spark, slack, most_moved):
    keys_df = spark.range(20_000).toDF("doc_id")
    before, after = (
        dict(assign_shards(keys_df, num_shards, slack=slack).drop("slot").collect())
        for num_shards in (40, 41)
    )
    assert max(Counter(before.values()).values()) <= 500 * (1 + slack)
    assert sum(before[key] != after[key] for key in before) < most_moved * len(before)


def test_assigns_every_edge_case_row(spark):
    rows = assign_shards(
        documents(spark, edge_case_rows()), 40, tie_breakers=["text"]
    ).collect()
    assert to_multiset(row[:4] for row in rows) == to_multiset(edge_case_rows())
    assert_balanced_and_contiguous(rows, 40)
    assert_passed_through(rows[0], "shard", "slot")


def test_skewed_key_is_split_across_tasks(spark):
    keys_df = spark.range(0, 9000, 1, 6).select(
        when(col("id") % 3 > 0, col("id")).alias("doc_id")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = (
            assign_shards(keys_df, 40)
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert_balanced_and_contiguous(rows, 40)
    assert max(Counter(row.task for row in rows if row.doc_id is None).values()) <= 1000


def test_writes_shards_with_one_shuffle_and_no_python_udfs(spark, tmp_path):
    sharded_df = assign_shards(spark.range(30).toDF("doc_id"), 3)
    plan = executed_plan(sharded_df)
    assert (
        plan.count("Exchange hashpartitioning") == 1
        and "Python" not in plan
        and "RDD" not in plan
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert sorted(
        spark.read.parquet(str(tmp_path / "shards/shard=2"))
        .toArrow()["slot"]
        .to_pylist()
    ) == list(range(10))


def test_handles_empty_input_and_rejects_zero_shards(no_documents):
    assert assign_shards(no_documents, 40).collect() == []
    with pytest.raises(ValueError):
        assign_shards(no_documents, 0)
