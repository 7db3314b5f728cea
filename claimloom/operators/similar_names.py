"""Exact edit-distance join that avoids comparing all pairs.

If a name is split into k + 1 segments, k edits leave at least one segment unchanged. Any name within k edits therefore
contains that segment at a nearby position, and an equi-join on segments finds every match. This is the partition
filter of Li, Deng, Wang and Feng, "Pass-Join" (VLDB 2011).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    floor,
    levenshtein,
    lit,
    struct,
    substring,
)

from claimloom.operators.joins import join_lookup


def fuzzy_join_names(
    df: DataFrame,
    name_col: str,
    lookup_df: DataFrame,
    lookup_col: str,
    blocking_key: str,
    max_distance: int,
) -> DataFrame:
    """Join `df` to `lookup_df` where `blocking_key` matches and the names are at most `max_distance` edits apart.

    The result has the columns of both inputs and the Levenshtein `distance`. A pair appears once per shared segment.
    """
    num_segments = max_distance + 1
    lookup_length = F.length(lookup_col)
    length = F.length(name_col)
    index_keys = array(
        *(
            _piece(lookup_col, lookup_length, i, num_segments, 0)
            for i in range(num_segments)
        )
    )
    # At least one unchanged segment has no more edits than segments on each side, which bounds the shifts to probe.
    probe_keys = [
        _piece(name_col, length - length_diff, segment_index, num_segments, shift)
        for length_diff in range(-max_distance, max_distance + 1)
        for segment_index in range(num_segments)
        for shift in range(-segment_index, segment_index + 1)
        if abs(length_diff - shift) <= max_distance - segment_index
    ]
    candidates_df = join_lookup(
        df.withColumn("piece", explode(array_distinct(array(*probe_keys)))),
        lookup_df.withColumn("piece", explode(index_keys)),
        [blocking_key, "piece"],
        copies=num_segments,
    )
    scored_df = candidates_df.drop("piece").withColumn(
        "distance", levenshtein(name_col, lookup_col, max_distance)
    )
    return scored_df.where(col("distance") >= 0)


def _piece(
    text_col: str, length: Column, segment_index: int, num_segments: int, shift: int
) -> Column:
    """Build a segment join key from `text_col`, using the segment bounds for a name of `length`, offset by `shift`."""
    start, end = (
        floor(length * bound / num_segments).cast("int")
        for bound in (segment_index, segment_index + 1)
    )
    content = substring(text_col, start + (shift + 1), end - start)
    return struct(
        length.alias("length"),
        lit(segment_index).alias("piece"),
        content.alias("content"),
    )
