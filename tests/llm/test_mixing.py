"""Test that sources reach their targets and each document gets its expected copy count, rounded up or down."""

from math import ceil, floor
from random import Random

from claimloom.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from tests.llm.brute_force import text_counts
from tests.llm.corpus import assert_passed_through, documents, edge_case_rows
from tests.support import to_multiset


def assert_systematic_sample(planned):
    for source in {row.source for row in planned}:
        source_rows = [row for row in planned if row.source == source]
        expected_copies = source_rows[0].target / (source_rows[0].source_size or 1)
        assert source_rows[0].source_size == sum(row["size"] for row in source_rows)
        assert {row.copies for row in source_rows} <= {
            floor(expected_copies),
            ceil(expected_copies),
        }
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - expected_copies * len(source_rows)
            )
            < 1
        )
        assert abs(
            sum(row.copies * row["size"] for row in source_rows) - source_rows[0].target
        ) <= max(row["size"] for row in source_rows)


def test_caps_small_sources_and_redistributes_excess(spark):
    sizes = {"B": 880, "a": 10, "é": 100, None: 10, "z": 0}
    docs_df = documents(
        spark,
        [
            (n, "w " * word_count, "en", source)
            for n, (source, word_count) in enumerate(sizes.items())
        ],
    )
    weights_df = assign_cyclic_weights(docs_df, (1, 2, 3))
    assert dict(weights_df.collect()) == {"B": 1, "a": 2, "z": 3, "é": 1, None: 2}
    targets = dict(plan_mix(docs_df, weights_df).select("source", "target").collect())
    assert targets == {"B": 640, "a": 30, "é": 300, None: 30, "z": 0}


def test_sampled_word_count_is_within_one_document_of_target_regardless_of_partitioning(
    spark,
):
    rng = Random(3)
    sources = rng.choices(["hot", "b", "c", "d"], [6, 2, 1, 1], k=600)
    docs_df = documents(
        spark,
        [
            (n, "w " * int(rng.lognormvariate(3, 1)), "en", name)
            for n, name in enumerate(sources)
        ],
    )
    weights_df = spark.createDataFrame(
        [("hot", 1.0), ("b", 0.5), ("b", 0.5), ("c", 0.7)], ["source", "weight"]
    )
    planned = plan_mix(docs_df, weights_df).collect()
    assert_systematic_sample(planned)
    assert {row.copies for row in planned if row.source == "d"} == {0}
    assert to_multiset(plan_mix(docs_df.repartition(5), weights_df)) == to_multiset(
        planned
    )
    assert to_multiset(plan_mix(docs_df, weights_df, seed=1)) != to_multiset(planned)


def test_mixes_edge_case_rows_and_preserves_columns(spark):
    docs_df = documents(spark, edge_case_rows())
    weights_df = assign_cyclic_weights(docs_df, (1, 2, 3))
    planned = plan_mix(docs_df, weights_df).collect()
    mixed = mix_sources(docs_df, weights_df).collect()
    assert to_multiset((*row[:4], row["size"]) for row in planned) == to_multiset(
        (*row, text_counts(row[1])[0]) for row in edge_case_rows()
    )
    assert_systematic_sample(planned)
    assert to_multiset((row.doc_id, row.source) for row in mixed) == to_multiset(
        (row.doc_id, row.source) for row in planned for _ in range(row.copies)
    )
    assert_passed_through(planned[0], "size", "target", "copies")
    assert_passed_through(mixed[0])


def test_empty_or_blank_input_returns_empty_mix(spark, no_documents):
    for docs_df in (no_documents, documents(spark, [(1, None), (2, " ")])):
        assert (
            mix_sources(docs_df, assign_cyclic_weights(docs_df, (1,))).collect() == []
        )
