"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing (LSH).

A covering family (Pagh, SODA 2016) is a set of bit masks such that, for any two fingerprints within a given Hamming
distance, some mask excludes all their differing bits. Every close pair therefore shares a bucket in at least one hash
table, so there are no false negatives.

Fingerprints are deduplicated before comparison. Oversized buckets are split rather than truncated: their members agree
on the masked bits, so a new covering family is applied to the remaining bits until all buckets are small enough.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, cycle, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    size,
    struct,
    xxhash64,
)

from claimloom.functions.constants import constant_array, constant_table
from claimloom.llm.batches import make_row_udf, slices_by_size
from claimloom.llm.expressions import utf8_bytes
from claimloom.llm.frames import (
    ROW_COLUMN,
    deduplicate_by_key,
    unpack_columns,
    pack_columns,
)
from claimloom.operators.components import connected_components
from claimloom.operators.joins import join_by_size, join_skewed, union_all
from claimloom.sources.scratch import stage

FINGERPRINT_BITS = 64
SEED = 42
MEMBERS_PER_CHUNK = 20_000


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    max_bucket_size: int = 1024,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `radius`, and grouping is transitive.
    `max_bucket_size` limits how many fingerprints are compared at once and does not affect the result.

    Text that is null or has no words gets fingerprint zero and is matched normally. Duplicate rows each produce an
    output row. Rows with a null id are matched too, but `component_id` is null only if all ids in the component are
    null. Empty input returns no rows. Other columns are ignored.
    """
    fingerprints = stage(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    min_ranks = _compute_min_ranks(fingerprints, col("doc_id"), radius, max_bucket_size)
    labelled = join_skewed(fingerprints, min_ranks, ["fingerprint"])
    return labelled.select("doc_id", "fingerprint", col("leader").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    max_bucket_size: int = 1024,
) -> DataFrame:
    """Keep one row per group from `find_near_duplicate_groups`, with its columns unchanged.

    The row with the smallest id is kept, with nulls sorted last. Ties are broken by text hash, and duplicate rows are
    reduced to one.
    """
    doc_id = col(ROW_COLUMN)["doc_id"]
    text = col(ROW_COLUMN)["text"]
    key_columns = {
        "unnamed": doc_id.isNull(),
        "id": coalesce(doc_id, lit(0)),
        "text_hash": xxhash64(text),
    }
    keyed_docs = pack_columns(docs).withColumns(key_columns)
    key = list(key_columns)
    fingerprints = stage(
        keyed_docs.select(*key, simhash(text, shingle_words).alias("fingerprint"))
    )
    representatives = _compute_min_ranks(
        fingerprints, struct(*key), radius, max_bucket_size
    ).where(col("first") == col("leader"))
    return unpack_columns(
        deduplicate_by_key(keyed_docs, key).join(
            representatives.select("leader.*"), key
        )
    )


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a signed long: the bits set in more than half of its shingles' XXH64 hashes.

    Only ASCII letters are lowercased, and words are split on ASCII whitespace. Text shorter than a shingle is treated
    as a single shingle.
    """
    return make_row_udf(
        partial(_compute_fingerprint, shingle_words=shingle_words), "long"
    )(utf8_bytes(text))


def covering_masks(bits: int, radius: int) -> list[int]:
    """Return submasks of `bits` such that any `radius` of those bits are all excluded by at least one mask.

    Bits are labelled with the non-zero vectors of length radius + 1 over GF(2), and a vector's mask contains the bits
    whose label isn't orthogonal to it. For any `radius` labels, some non-zero vector is orthogonal to all of them.
    """
    vectors = range(1, 2 ** (radius + 1))
    labelled_bits = list(
        zip((1 << i for i in range(FINGERPRINT_BITS) if bits >> i & 1), cycle(vectors))
    )
    return [
        sum(bit for bit, label in labelled_bits if (label & vector).bit_count() % 2)
        for vector in vectors
    ]


def build_fingerprint_edges(
    fingerprints: DataFrame, radius: int, max_bucket_size: int
) -> DataFrame:
    """Build (`node`, `neighbour`) edges between distinct fingerprints.

    The edges give the same connected components as all pairs within `radius` would. Only the masks are collected or
    broadcast without a size check, and their number depends only on the radius.
    """
    if radius < 0 or max_bucket_size < 2**radius:
        raise ValueError(
            "The radius can't be negative, and a bucket must have room for 2 ** radius fingerprints"
        )
    bucket_key = ["mask", "key"]
    initial_masks = constant_array(
        map(_to_signed_long, _splitting_masks(~0, radius)), "long"
    )
    members = fingerprints.select("fingerprint", explode(initial_masks).alias("mask"))
    small_buckets = []
    while True:
        members = members.withColumn("key", col("fingerprint").bitwiseAND(col("mask")))
        oversized_buckets = stage(
            members.groupBy(*bucket_key)
            .count()
            .where(col("count") > max_bucket_size)
            .select(*bucket_key)
        )
        small_bucket_members = join_by_size(
            members, oversized_buckets, bucket_key, "left_anti"
        )
        small_buckets.append(
            small_bucket_members.groupBy(*bucket_key).agg(
                collect_list("fingerprint").alias("members")
            )
        )
        masks = [
            mask for (mask,) in oversized_buckets.select("mask").distinct().collect()
        ]
        if not masks:
            break
        refined_masks = sorted(
            {
                (mask, _to_signed_long(mask | extra_bits))
                for mask in masks
                for extra_bits in _splitting_masks(~mask, radius)
            }
        )
        mask_lookup = broadcast(
            constant_table(
                fingerprints.sparkSession, refined_masks, mask="long", finer="long"
            )
        )
        members_to_split = join_by_size(
            members, oversized_buckets, bucket_key, "left_semi"
        ).join(mask_lookup, "mask")
        members = stage(
            members_to_split.select(
                "fingerprint", col("finer").alias("mask")
            ).distinct()
        )
    candidate_buckets = (
        union_all(small_buckets).where(size("members") > 1).select("members")
    )
    return candidate_buckets.mapInArrow(
        partial(_spanning_edges, radius=radius), "node long, neighbour long"
    )


def _compute_min_ranks(
    fingerprints: DataFrame, rank: Column, radius: int, max_bucket_size: int
) -> DataFrame:
    """Return each distinct `fingerprint` with the minimum rank of its rows (`first`) and its component (`leader`)."""
    nodes = stage(fingerprints.groupBy("fingerprint").agg(F.min(rank).alias("first")))
    components = connected_components(
        build_fingerprint_edges(nodes, radius, max_bucket_size)
    )
    labelled_nodes = join_by_size(nodes, components, {"node": "fingerprint"}, "left")
    labelled_nodes = labelled_nodes.withColumn(
        "component", coalesce("component", "fingerprint")
    )
    component_ranks = labelled_nodes.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    return join_skewed(labelled_nodes, component_ranks, ["component"]).drop("component")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.frombuffer(
        b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED))), np.uint8
    )
    bits = np.unpackbits(hashes).reshape(-1, FINGERPRINT_BITS)
    majority = 2 * bits.sum(axis=0, dtype=np.uint32) > len(bits)
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def _splitting_masks(free_bits: int, radius: int) -> list[int]:
    """Return a covering family over the free bits with no empty masks, so that buckets keep shrinking.

    If there are too few bits to use all labels, fall back to every mask that excludes `radius` of the free bits.
    """
    masks = covering_masks(free_bits, radius)
    if all(masks):
        return masks
    bit_values = [1 << i for i in range(FINGERPRINT_BITS) if free_bits >> i & 1]
    return [
        sum(bit_values) - sum(excluded) for excluded in combinations(bit_values, radius)
    ]


def _to_signed_long(bits: int) -> int:
    return (bits + 2 ** (FINGERPRINT_BITS - 1)) % 2**FINGERPRINT_BITS - 2 ** (
        FINGERPRINT_BITS - 1
    )


def _spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Check Hamming distances within each bucket and emit one edge per linked fingerprint rather than per pair."""
    for batch in batches:
        buckets = batch["members"]
        for row_slice in slices_by_size(buckets.offsets.to_numpy(), MEMBERS_PER_CHUNK):
            members = buckets[row_slice].flatten().to_numpy()
            sizes = buckets[row_slice].value_lengths().to_numpy()
            nodes, node_indices = np.unique(members, return_inverse=True)
            left, right = _find_close_pairs(
                members.view(np.uint64), np.repeat(np.cumsum(sizes), sizes), radius
            )
            roots = nodes[
                _label_components(len(nodes), node_indices[left], node_indices[right])
            ]
            yield pa.record_batch(
                {"node": nodes[roots != nodes], "neighbour": roots[roots != nodes]}
            )


def _find_close_pairs(
    members: np.ndarray, bucket_ends: np.ndarray, radius: int
) -> np.ndarray:
    """Return index pairs of same-bucket members within `radius`, comparing one offset at a time across all buckets."""
    pairs = []
    indices = np.arange(len(members))
    offset = 0
    while len(indices):
        offset += 1
        indices = indices[indices + offset < bucket_ends[indices]]
        matches = indices[
            np.bitwise_count(members[indices] ^ members[indices + offset]) <= radius
        ]
        pairs.append(np.stack([matches, matches + offset]))
    return np.hstack(pairs)


def _label_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest index in its component, using union-find with path compression."""
    root = np.arange(num_nodes)
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    return root
