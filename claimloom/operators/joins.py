"""Union helpers and skew-tolerant joins."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    shiftright,
    try_element_at,
    xxhash64,
)

from claimloom.functions.constants import constant_array
from claimloom.functions.logic import all_of
from claimloom.sources.jvm import get_broadcast_threshold, estimate_input_bytes
from claimloom.sources.scratch import stage

# Column names common to both sides, or a mapping from lookup key columns to left-side columns or expressions.
JoinKeys = Sequence[str] | Mapping[str, Column | str]

SKEW_SAMPLE_FRACTION = 0.01
# Salt buckets are smaller than a partition by this factor, since several buckets can hash to the same partition.
SALT_BUCKETS_PER_PARTITION = 4
# Every row is checked against the salted keys, so only the hottest are salted. Adaptive query execution (AQE) handles the rest.
MAX_SALTED_KEYS = 200
# Size of one 64-bit bitmap word when stored as a row of a broadcast table.
BYTES_PER_WORD = 32

_shuffle_seeds = count()


def union_all(
    dfs: Iterable[DataFrame], allow_missing_columns: bool = False
) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(
        lambda left, right: left.unionByName(right, allow_missing_columns), dfs
    )


def union_or_empty(
    spark: SparkSession, dfs: Iterable[DataFrame], schema: str
) -> DataFrame:
    """Union the DataFrames by column name, or return an empty DataFrame with `schema` if there are none."""
    return union_all(list(dfs) or [spark.createDataFrame([], schema)])


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: JoinKeys,
    how: str = "inner",
    copies: int = 1,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join a large DataFrame to a lookup with few rows per key, avoiding a shuffle when it is safe to broadcast.

    The result has the columns of `df` plus the lookup's non-key columns. `copies` is the maximum factor by which the
    lookup replicates its source data.

    Lookups grow with the data, so the join strategy is chosen by size. A lookup whose inputs exceed Spark's broadcast
    threshold is staged first so that `join_by_size` sees its actual size, as a selective query on a large table is often small.
    """
    return join_by_size(df, _stage_if_large(lookup, copies), on, how, skewed_like)


def join_by_size(
    df: DataFrame,
    lookup: DataFrame,
    on: JoinKeys,
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Use a broadcast join if the lookup's inputs fit Spark's broadcast threshold, otherwise use `join_skewed`."""
    if estimate_input_bytes(lookup) <= get_broadcast_threshold(df.sparkSession):
        return _join_on_keys(df, broadcast(lookup), _normalize_join_keys(on), how)
    return join_skewed(df, lookup, on, how, skewed_like)


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    on: JoinKeys,
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Shuffle-join to a lookup, distributing hot keys across tasks. Join key types must match on both sides.

    AQE splits skewed partitions using existing shuffle statistics, but only if no other operator shares the join's
    partitioning. An upstream or downstream aggregation or join on the same key would share it and silently disable the
    optimization. To prevent this, a uniquely seeded hash of the keys is added to the join condition.

    If `df` comes from a staged table, which is cheap to sample, pass that table as `skewed_like`. Hot keys in the sample
    are then salted before the join: their rows are hashed into salt buckets, by `id` if present, and the matching lookup
    rows are replicated for each bucket. Source tables are never rescanned for sampling.
    """
    return _join_on_keys(df, *_salt_hot_keys(df, lookup, on, skewed_like), how)


def join_distinct(
    df: DataFrame,
    lookup: DataFrame,
    on: JoinKeys,
    detail_col: str,
    derived_cols: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Join a staged DataFrame as in `join_lookup` and deduplicate the result within the same shuffle.

    Both sides must also match on `detail_col` (null-safe), which is dropped from the result. The join keys must not
    depend on it, so that rows differing only in that column are co-located. `derived_cols` are applied before
    deduplication, so rows don't have to carry a large lookup value when only part of it is needed.
    """
    lookup = _stage_if_large(lookup).withColumnRenamed(detail_col, "_detail")
    if estimate_input_bytes(lookup) <= get_broadcast_threshold(df.sparkSession):
        joined_df = join_by_size(df, lookup, on)
        partition_cols = {}
    else:
        lookup, join_keys = _salt_hot_keys(df.drop(detail_col), lookup, on, df)
        joined_df = _join_on_keys(df, lookup.hint("merge"), join_keys, "inner")
        # Including the join keys in the deduplication lets Spark reuse the join's partitioning.
        existing_key_cols = () if isinstance(on, Mapping) else on
        partition_cols = {
            f"_place_{name}": value
            for name, value in join_keys.items()
            if name not in existing_key_cols
        }
    # A plain equality predicate would become an additional shuffle key.
    detail_matches = array_contains(array(array("_detail")), array(detail_col))
    matched_df = joined_df.where(detail_matches).drop(detail_col, "_detail")
    return (
        matched_df.withColumns({**partition_cols, **(derived_cols or {})})
        .distinct()
        .drop(*partition_cols)
    )


def semi_join_dense(df: DataFrame, lookup: DataFrame, on: JoinKeys) -> DataFrame:
    """Semi-join to a lookup, optimized for cases where most rows match.

    If the lookup is too large to broadcast, it is compared with the distinct keys of `df`, which costs an extra scan.
    Unmatched keys are then removed with `anti_join_sparse` to avoid shuffling the matching rows.
    """
    lookup = _stage_if_large(lookup)
    join_keys = _normalize_join_keys(on)
    if (
        not BYTES_PER_WORD
        <= get_broadcast_threshold(df.sparkSession)
        < estimate_input_bytes(lookup)
    ):
        return join_by_size(df, lookup, on, "left_semi")
    non_null_df = df.where(all_of(map(isnotnull, join_keys.values())))
    distinct_keys = non_null_df.select(
        *(value.alias(name) for name, value in join_keys.items())
    ).distinct()
    return anti_join_sparse(
        non_null_df,
        stage(distinct_keys.join(lookup.hint("merge"), list(join_keys), "left_anti")),
        on,
    )


def anti_join_sparse(df: DataFrame, lookup: DataFrame, on: JoinKeys) -> DataFrame:
    """Anti-join to a staged lookup, optimized for cases where few rows match.

    If the lookup is too large to broadcast, a bitmap of its key hashes (a single-hash Bloom filter) is broadcast instead.
    Rows whose bit is unset cannot match and skip the shuffle; the rest go through an exact join. This scans `df` twice.
    """
    threshold = get_broadcast_threshold(df.sparkSession)
    join_keys = _normalize_join_keys(on)
    if estimate_input_bytes(lookup) <= threshold or threshold < BYTES_PER_WORD:
        return join_by_size(df, lookup, on, "left_anti")

    def get_bitmap_position(hash_col: Column) -> tuple[Column, Column]:
        bit_mask = call_function(
            "shiftleft", lit(1).cast("long"), pmod(hash_col, lit(64)).cast("int")
        )
        return pmod(shiftright(hash_col, 6), lit(threshold // BYTES_PER_WORD)), bit_mask

    word_index, bit_mask = get_bitmap_position(xxhash64(*join_keys))
    bitmap = broadcast(
        lookup.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    )
    word_index, bit_mask = get_bitmap_position(xxhash64(*join_keys.values()))
    is_bit_set = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
    false_positives = join_skewed(
        df.join(bitmap, is_bit_set, "left_semi"), lookup, on, "left_anti"
    )
    return df.join(bitmap, is_bit_set, "left_anti").unionByName(false_positives)


def _stage_if_large(lookup: DataFrame, copies: int = 1) -> DataFrame:
    return (
        stage(lookup)
        if 0
        <= get_broadcast_threshold(lookup.sparkSession)
        < estimate_input_bytes(lookup) * copies
        else lookup
    )


def _salt_hot_keys(
    df: DataFrame, lookup: DataFrame, on: JoinKeys, skewed_like: DataFrame | None
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the lookup and join keys for `join_skewed`, adding a seeded key hash and a salt for hot keys."""
    join_keys = _normalize_join_keys(on)
    seed = lit(next(_shuffle_seeds))
    key_hash = xxhash64(seed, *join_keys.values())
    lookup = lookup.withColumn("_hash", xxhash64(seed, *join_keys))
    join_keys["_hash"] = key_hash

    if skewed_like is not None and (
        bucket_counts := _estimate_salt_buckets(skewed_like, key_hash)
    ):
        bucket_count_map = map_from_arrays(
            constant_array(bucket_counts, "long"),
            constant_array(bucket_counts.values(), "long"),
        )

        def get_bucket_count(hash_col: Column) -> Column:
            return coalesce(try_element_at(bucket_count_map, hash_col), lit(1))

        lookup = lookup.withColumn(
            "_piece", explode(sequence(lit(0), get_bucket_count(col("_hash")) - 1))
        )
        identity_cols = ["id"] if "id" in df.columns else df.columns
        join_keys["_piece"] = pmod(xxhash64(*identity_cols), get_bucket_count(key_hash))
    return lookup, join_keys


def _estimate_salt_buckets(df: DataFrame, key_hash: Column) -> dict[int, int]:
    """Sample `df` for keys that would fill much of a partition and return their salt bucket counts by key hash."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_df = df.sample(SKEW_SAMPLE_FRACTION, seed=0).select(key_hash.alias("hash"))
    row_counts = dict(
        sample_df.rollup("hash")
        .count()
        .orderBy(desc("count"))
        .take(MAX_SALTED_KEYS + 1)
    )
    sample_size = row_counts.pop(None, 0)
    bucket_counts = {
        hash_value: row_count
        * num_partitions
        * SALT_BUCKETS_PER_PARTITION
        // sample_size
        for hash_value, row_count in row_counts.items()
    }
    return {
        hash_value: bucket_count
        for hash_value, bucket_count in bucket_counts.items()
        if bucket_count > 1
    }


def _normalize_join_keys(on: JoinKeys) -> dict[str, Column]:
    pairs = on.items() if isinstance(on, Mapping) else zip(on, on)
    return {
        name: col(value) if isinstance(value, str) else value for name, value in pairs
    }


def _join_on_keys(
    df: DataFrame, lookup: DataFrame, join_keys: dict[str, Column], how: str
) -> DataFrame:
    key_aliases = {name: f"_lookup_{name}" for name in join_keys}
    condition = [value == col(key_aliases[name]) for name, value in join_keys.items()]
    return df.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
