"""Exact substring deduplication: remove every passage that occurs more than once in a corpus, using suffix sorting.

A byte window is repeated if its suffix has a common prefix of that length with an adjacent suffix in sorted order. An
index of the whole corpus would not fit in one task, so the work is partitioned without losing any matches:

1. Split texts into short overlapping segments, such that equal windows always have the same anchor (`minimizers`).
   A segment with a unique anchor can't contain a repeat, so its bytes are never shuffled.
2. Deduplicate and count identical segments, so duplicates don't cause skew. If an anchor has only one distinct segment,
   occurring at least twice, that segment lies inside a duplicated passage and doesn't need to be indexed.
3. Partition all other segments by anchor. Index each block column by column (`collection_bwt`) and read the repeats
   from the index. This finds the start and end of every passage.
4. If an anchor has too many distinct segments for one block (e.g. a very common line), split them again with whole
   windows as anchors. These anchors can't be skewed, since identical windows are deduplicated and counted.

Segments are considered identical if two 64-bit hashes match.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    inline,
    lit,
    lpad,
    overlay,
    shiftleft,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from claimloom.llm.batches import flatten_bytes, slices_by_size
from claimloom.llm.collection_bwt import build_bwt
from claimloom.llm.expressions import split_around_spans, bind, utf8_bytes
from claimloom.llm.frames import (
    ROW_COLUMN,
    deduplicate_by_key,
    unpack_columns,
    pack_columns,
)
from claimloom.llm.minimizers import Segments, split_into_segments
from claimloom.operators.joins import join_by_size, join_lookup, join_skewed, union_all
from claimloom.sources.jvm import SharedPath
from claimloom.sources.scratch import briefly_staged, new_scratch_path, stage

# Composite key of a string: the id and text hash for a document, or the anchor and content hashes for a segment.
STRING_KEY = ["major", "minor"]
HASH_BYTES = 8
BYTES_AT_ONCE = 1 << 22


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 200,
    anchor_bytes: int = 96,
    segments_per_block: int = 8192,
) -> DataFrame:
    """Add `removed_spans`, the maximal (`start`, `end`) ranges of removed bytes, and `kept`, the remaining bytes.

    A byte of `text` is removed if it lies in a substring of `window` bytes that also occurs at another position, in the
    same or any other document. All occurrences are removed. `kept` is binary because a removal can split a multi-byte
    character. `anchor_bytes` and `segments_per_block` only affect how the work is partitioned.

    Null text is treated as empty, and text shorter than the window is kept in full. Duplicate rows count as repeats of
    each other. Every input row produces an output row, including duplicates and rows with a null id. Empty input
    returns no rows. Other columns pass through unless they share a name with an output column.
    """
    spark = docs.sparkSession
    text = col(ROW_COLUMN)["text"]
    doc_id = coalesce(col(ROW_COLUMN)["doc_id"], lit(0)).cast("long")
    keyed_docs = pack_columns(docs).withColumns(
        {"major": doc_id, "minor": xxhash64(text)}
    )
    strings = keyed_docs.select(
        *STRING_KEY, utf8_bytes(text).alias("data"), lit(1).cast("long").alias("copies")
    )

    work_folder = str(SharedPath(spark, new_scratch_path(spark, "suffixes")))
    search = _RepeatSearch(
        window, min(anchor_bytes, window), segments_per_block, work_folder
    )
    packed_span = shiftleft(col("start").cast("long"), 32) + col("end")
    spans = (
        search.repeated_spans(strings)
        .groupBy(*STRING_KEY)
        .agg(collect_set(packed_span).alias("spans"))
    )
    merged_spans = arrow_udf(
        _merge_overlapping_spans, "array<struct<start int, end int>>"
    )("spans")
    annotated = join_lookup(
        keyed_docs, spans.withColumn("spans", merged_spans), STRING_KEY, "left"
    )

    annotated = annotated.withColumn("removed_spans", coalesce("spans", array()))
    fragments = split_around_spans(utf8_bytes(text), col("removed_spans")).cast(
        "array<string>"
    )
    return unpack_columns(
        annotated.withColumn("kept", concat_ws("", fragments).cast("binary")),
        "removed_spans",
        "kept",
    )


@dataclass(frozen=True)
class _RepeatSearch:
    window: int
    anchor_bytes: int
    segments_per_block: int
    work_folder: str

    def repeated_spans(self, strings: DataFrame) -> DataFrame:
        """Return spans covering all repeated windows, given keyed strings with `data` and `copies` columns."""
        shared_segments = _find_shared_segments(strings, self.window, self.anchor_bytes)
        occurrence = F.min(struct(*STRING_KEY, "start", "windows", "lead")).alias(
            "occurrence"
        )
        distinct = shared_segments.groupBy("anchor", "content").agg(
            F.sum("copies").alias("copies"), occurrence
        )
        distinct = stage(distinct.select("anchor", "content", "copies", "occurrence.*"))
        multi_segment_anchors = stage(
            distinct.groupBy("anchor")
            .agg(count("*").alias("rivals"))
            .where(col("rivals") > 1)
        )

        exact_duplicates = join_by_size(
            distinct, multi_segment_anchors, ["anchor"], "left_anti"
        )
        segments = stage(
            _attach_segment_bytes(
                join_by_size(distinct, multi_segment_anchors, ["anchor"]),
                strings,
                self.window,
            )
        )
        is_skewed = col("rivals") > self.segments_per_block
        span_dfs = [
            exact_duplicates.select(
                "anchor", "content", lit(0), col("windows") + self.window - 1
            ),
            self.search_blocks(segments.where(~is_skewed)),
        ]
        if not multi_segment_anchors.where(is_skewed).isEmpty():
            window_spans = replace(self, anchor_bytes=self.window).repeated_spans(
                segments.where(is_skewed)
            )
            span_dfs.append(
                window_spans.groupBy(*STRING_KEY).agg(F.min("start"), F.max("end"))
            )

        segment_spans = union_all(
            df.toDF("anchor", "content", "first_byte", "last_end") for df in span_dfs
        )
        last_start = col("start") + (col("repeats") - 1) * col("windows")
        span_columns = {
            "start": col("start") + col("first_byte"),
            "end": last_start + col("last_end"),
        }
        return (
            join_skewed(shared_segments, segment_spans, ["anchor", "content"])
            .withColumns(span_columns)
            .select(*STRING_KEY, *span_columns)
        )

    def search_blocks(self, segments: DataFrame) -> DataFrame:
        """Find each segment's repeated bytes. A segment is shorter than two windows, so they form a single span.

        Indexing is quadratic in string length. Every window of a segment contains the whole anchor, so the anchor is
        first replaced by its hash and the window length is reduced accordingly.
        """
        anchor_hash = unhex(lpad(F.hex("major"), 2 * HASH_BYTES, "0"))
        compact_data = overlay(
            "data", anchor_hash, col("lead") + 1, lit(self.anchor_bytes)
        )
        compact_window = self.window - self.anchor_bytes + HASH_BYTES

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _rebatch_by_anchor(batches, self.segments_per_block):
                is_repeated = _find_repeated_windows(
                    block["data"],
                    block["copies"].to_numpy(),
                    compact_window,
                    self.work_folder,
                )
                first = is_repeated.argmax(axis=0)
                last = len(is_repeated) - 1 - is_repeated[::-1].argmax(axis=0)
                columns = [
                    *block.select(STRING_KEY).columns,
                    *np.int32([first, last + self.window]),
                ]
                yield pa.record_batch(columns, [*STRING_KEY, "start", "end"]).filter(
                    is_repeated.any(axis=0)
                )

        num_partitions = int(
            segments.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        partitioned = segments.select(
            *STRING_KEY, "copies", compact_data.alias("data")
        ).repartition(num_partitions, "major")
        return partitioned.sortWithinPartitions("major").mapInArrow(
            search_partition, "major long, minor long, start int, end int"
        )


def _find_shared_segments(
    strings: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Return the locations of segments whose anchor occurs more than once."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices_by_size(
                flatten_bytes(batch["data"])[1], BYTES_AT_ONCE
            ):
                if chunks := list(
                    split_into_segments(
                        *flatten_bytes(batch["data"][row_slice]), window, anchor_bytes
                    )
                ):
                    combined = Segments(*map(np.concatenate, zip(*chunks)))
                    source_rows = (
                        batch[row_slice]
                        .select([*STRING_KEY, "copies"])
                        .take(combined.text)
                    )
                    locations = np.array(
                        [
                            combined.start,
                            combined.windows,
                            combined.lead,
                            combined.repeats,
                        ],
                        np.int32,
                    )
                    yield pa.record_batch(
                        [
                            *source_rows.columns,
                            combined.anchor,
                            combined.content,
                            *locations,
                        ],
                        list(schema),
                    )

    schema = dict.fromkeys([*STRING_KEY, "copies", "anchor", "content"], "long")
    schema |= dict.fromkeys(["start", "windows", "lead", "repeats"], "int")
    with briefly_staged(
        strings.mapInArrow(extract_segments, ", ".join(map(" ".join, schema.items())))
    ) as segments:
        segments = segments.withColumn("copies", col("copies") * col("repeats"))
        shared_anchors = (
            segments.groupBy("anchor")
            .agg(F.sum("copies").alias("uses"))
            .where(col("uses") > 1)
        )
        return stage(
            join_lookup(
                segments, shared_anchors.select("anchor"), ["anchor"], "left_semi"
            )
        )


def _attach_segment_bytes(
    distinct: DataFrame, strings: DataFrame, window: int
) -> DataFrame:
    """Return each distinct segment as a keyed string, reading its bytes from its representative occurrence."""
    segments_by_string = distinct.groupBy(*STRING_KEY).agg(
        collect_list(struct(*distinct.drop(*STRING_KEY).columns)).alias("wanted")
    )

    def slice_segments(data: Column) -> Column:
        def with_bytes(segment: Column) -> Column:
            return segment.withField(
                "data",
                substring(data, segment["start"] + 1, segment["windows"] + window - 1),
            )

        return transform("wanted", with_bytes)

    segments = (
        deduplicate_by_key(strings, STRING_KEY)
        .join(segments_by_string, STRING_KEY)
        .select(inline(bind(col("data"), slice_segments)))
    )
    return segments.withColumnsRenamed({"anchor": "major", "content": "minor"}).drop(
        "start", "windows"
    )


def _rebatch_by_anchor(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch anchor-sorted segments into blocks of `block_size` rows, extended so that no anchor is split."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while (
            len(anchors := buffer["major"].to_numpy()) > block_size
            and anchors[block_size - 1] != anchors[-1]
        ):
            stop = int(np.searchsorted(anchors, anchors[block_size - 1], "right"))
            yield buffer[:stop]
            buffer = buffer[stop:]
    if buffer:
        yield buffer


def _find_repeated_windows(
    segments: pa.Array, copies: np.ndarray, window: int, work_folder: str
) -> np.ndarray:
    """Return a mask, indexed by start offset and segment, of windows that occur at least twice, counting `copies`."""
    data, offsets = flatten_bytes(segments)
    index = build_bwt(data, offsets, window, work_folder)
    # Suffixes that start with the same window are adjacent, so a shorter common prefix starts a new interval.
    interval_ids = np.cumsum(index.common_prefixes < window, dtype=np.int32)
    window_counts = np.diff(offsets) - window + 1
    intervals = np.array(
        [
            interval_ids[ranks]
            for _, ranks in zip(range(window_counts.max()), index.suffix_places())
        ]
    )
    is_valid = np.arange(len(intervals))[:, None] < window_counts
    occurrences = np.bincount(intervals.ravel(), (is_valid * copies).ravel())
    return is_valid & (occurrences[intervals] > 1)


def _merge_overlapping_spans(lists: pa.Array) -> pa.Array:
    """Merge overlapping or adjacent spans in each list. Each span is a long with its start in the high 32 bits."""
    starts, ends = np.divmod(lists.flatten().to_numpy(), 1 << 32)
    # Shift each list into its own disjoint range so that all lists can be merged in one pass.
    shifts = np.repeat(np.arange(len(lists)) << 32, lists.value_lengths().to_numpy())
    starts = np.sort(starts + shifts)
    ends = np.sort(ends + shifts)
    has_gap = starts[1:] > ends[:-1]
    starts = np.append(starts[:1], starts[1:][has_gap])
    ends = np.append(ends[:-1][has_gap], ends[-1:])
    offsets = np.searchsorted(starts >> 32, np.arange(len(lists) + 1)).astype(np.int32)
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return pa.ListArray.from_arrays(offsets, spans)
