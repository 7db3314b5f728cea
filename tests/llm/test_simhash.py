"""Test SimHash fingerprints and connected components against brute force, including oversized buckets."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from claimloom.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.llm import brute_force
from tests.llm.corpus import assert_passed_through, documents, edge_case_rows, prose
from tests.support import to_multiset, executed_plan, settings


def near_duplicate_rows():
    original = prose("original", 1500).split()
    edited_rows = [
        (n, " ".join([*original[:n], f"edit{n}", *original[n + n % 3 :]]))
        for n in range(100, 130)
    ]
    short_rows = [
        (1, "One"),
        (2, "one  "),
        (3, "two\nWORDS"),
        (4, "Two words"),
        (5, "É"),
        (6, "é"),
        (None, "ONE"),
    ]
    return [*edited_rows, *short_rows, *edge_case_rows()]


def expected_groups(rows):
    """Return the fingerprints, component member IDs and component labels, each with one entry per row."""
    fingerprints = [brute_force.fingerprint(row[1]) for row in rows]
    labels = brute_force.find_components(fingerprints, 2)
    return (
        fingerprints,
        [
            [row[0] for row, row_label in zip(rows, labels) if row_label == label]
            for label in labels
        ],
        labels,
    )


def smallest(ids):
    return min(set(ids) - {None}, default=None)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_radius(radius):
    masks = covering_masks(2**64 - 1, radius)
    assert len(masks) == 2 ** (radius + 1) - 1 and min(map(int.bit_count, masks)) >= 32
    for flipped_bits in map(sum, combinations([1 << bit for bit in range(64)], radius)):
        assert any(mask & flipped_bits == 0 for mask in masks)


@pytest.mark.parametrize("largest_bucket", [4, 1024])
def test_oversized_buckets_preserve_connectivity(spark, largest_bucket):
    rng = Random(4)
    centre = rng.getrandbits(64)
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(40, 64), rng.randint(2, 5)))
        for _ in range(250)
    }
    fingerprints = sorted(fingerprints | set(range(8)) | {2**64 - 1, 2**63 - 1})
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges = build_fingerprint_edges(
        spark.createDataFrame(pa.table({"fingerprint": signed})), 2, largest_bucket
    ).collect()

    labels = np.arange(len(fingerprints))
    for edge in edges:
        endpoint_labels = labels[list(map(signed.index, edge))]
        labels[labels == endpoint_labels.max()] = endpoint_labels.min()
    assert 20 < len(set(labels)) < 200
    assert labels.tolist() == brute_force.find_components(fingerprints, 2)


def test_groups_match_brute_force(spark):
    rows = near_duplicate_rows()
    fingerprints, groups, _ = expected_groups(rows)
    actual = find_near_duplicate_groups(documents(spark, rows).coalesce(2)).collect()
    assert (
        len(
            {
                fingerprint
                for fingerprint, group in zip(fingerprints, groups)
                if 100 in group
            }
        )
        > 3
    )
    assert to_multiset(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == to_multiset(zip((row[0] for row in rows), fingerprints, map(smallest, groups)))


def test_deduplication_keeps_one_row_per_group(spark):
    _, groups, labels = expected_groups(near_duplicate_rows())
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = drop_near_duplicates(
            documents(spark, near_duplicate_rows()).coalesce(2)
        )
        plan = executed_plan(deduplicated_df)
        actual = deduplicated_df.collect()
    # The plan lists the branch carrying the document text first; it should have exactly one shuffle.
    assert plan.partition("Scan")[0].count("Exchange") == 1
    assert to_multiset([row.doc_id] for row in actual) == to_multiset(
        [smallest(groups[label])] for label in set(labels)
    )
    assert_passed_through(actual[0])


def test_handles_empty_input(no_documents):
    assert (
        find_near_duplicate_groups(no_documents).collect()
        == drop_near_duplicates(no_documents).collect()
        == []
    )
