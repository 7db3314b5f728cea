"""Test approximate nearest neighbour search for high recall, small candidate sets and exact scores."""

from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest

from claimloom.llm.neighbours import (
    CollisionIndex,
    SearchSettings,
    nearest_by_inner_product,
)
from tests.llm import brute_force
from tests.llm.corpus import with_clashing_columns
from tests.support import to_multiset


def embeddings(spark, ids, vectors):
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    return with_clashing_columns(spark.createDataFrame(pa.table(columns)))


@pytest.mark.parametrize("spread_of_lengths", [0.0, 0.6])
def test_recall_and_scores_across_multiple_blocks(spark, spread_of_lengths):
    rng = np.random.default_rng(7)
    ids = np.arange(3000)
    vectors = rng.standard_normal((3000, 32))
    vectors *= rng.lognormal(0, spread_of_lengths, (3000, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    vectors[::3] = vectors[0]
    vectors = vectors.astype(np.float32).astype(float)
    embeddings_df = embeddings(spark, ids, vectors.tolist())
    settings = SearchSettings(vectors_per_block=1000, queries_per_block=40)
    results = sorted(
        nearest_by_inner_product(
            embeddings_df, embeddings_df.where("vec_id % 20 = 0"), 20, settings
        ).collect()
    )

    ground_truth = {
        query: brute_force.find_nearest_neighbours(ids, vectors, query, 20)
        for query in range(0, 3000, 20)
    }
    assert [row[:2] for row in results] == [
        (query, rank) for query in ground_truth for rank in range(1, 21)
    ]
    assert np.mean([row.vec_id in ground_truth[row.query_id] for row in results]) > 0.95
    exact_scores = [vectors[row.query_id] @ vectors[row.vec_id] for row in results]
    assert [row.score for row in results] == pytest.approx(exact_scores, rel=1e-12)
    assert [row.vec_id for row in results[:20]] == ground_truth[0]


def test_collision_threshold_prunes_most_candidates():
    rng = np.random.default_rng(8)
    vectors = np.repeat(
        rng.standard_normal((100, 32)), 30, axis=0
    ) + 0.3 * rng.standard_normal((3000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = CollisionIndex(np.arange(3000), vectors, SearchSettings())
    candidates = np.flatnonzero(index.frequent(index.project(vectors[0]), radius=0.6))
    assert set(range(30)) <= set(candidates) and len(candidates) < 100


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1, 0]),
        (1, [-2, 1]),
        (2, [3, 5]),
        (2, [1, 1]),
        (3, [3, -5]),
        (4, [9, 9, 9]),
    ] * 2
    invalid_rows = [
        (None, [9, 9]),
        (20, None),
        (40, [0, 0]),
        (5, [nan, 1]),
        (6, [inf, 1]),
        (7, [None, 1]),
        (60, []),
    ]
    embeddings_df = embeddings(spark, *zip(*valid_rows, *invalid_rows))
    neighbours_df = nearest_by_inner_product(
        embeddings_df, embeddings_df.where("vec_id % 20 = 0"), 20
    )
    assert [data_type for _, data_type in neighbours_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert to_multiset(neighbours_df) == to_multiset(
        [(0, 1, 2, 3.0), (0, 2, 3, 3.0), (0, 3, 1, -2.0)]
    )


def test_empty_input_or_single_vector_returns_no_neighbours(spark):
    for embeddings_df in (embeddings(spark, [], []), embeddings(spark, [0], [[1.0]])):
        assert (
            nearest_by_inner_product(embeddings_df, embeddings_df, 20).collect() == []
        )
