"""Byte-level BPE encoding and decoding with a given vocabulary. Both run per partition, without a shuffle."""

import base64
import heapq
from array import array
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col

from claimloom.llm.batches import unflatten_bytes, flatten_bytes, slices_by_size
from claimloom.llm.expressions import sanitize_text
from claimloom.llm.pretokenizer import Pretokenizer, pretokenizer

Ranks = Mapping[bytes, int]

BYTES_AT_ONCE = 1 << 20
# Limits for the per-task merge cache: the number of pieces and the length of each piece.
CACHED_PIECES = 500_000
MAX_CACHED_PIECE_BYTES = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary from a rank file with one base64-encoded token and its rank per line."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, lines))
        }


def encode(docs: DataFrame, ranks: Ranks, text: str = "text") -> DataFrame:
    """Tokenize the text, adding `token_ids` and `token_offsets` (the starting byte offset of each token).

    The offsets allow any token range to be decoded by slicing the text. There are no special tokens.

    Null or empty text produces no tokens, and invalid UTF-8 is replaced with U+FFFD. Pieces are merged whole regardless
    of length, and rank ties go to the leftmost pair. Each input row, including duplicates, produces one output row.
    Other columns pass through unless an output column has the same name.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes"
        )
    # The vocabulary is safe to broadcast because its size doesn't depend on the corpus.
    vocabulary = docs.sparkSession.sparkContext.broadcast(dict(ranks))
    splitter = pretokenizer()

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(vocabulary.value, splitter)
        for texts in batches:
            for row_slice in slices_by_size(flatten_bytes(texts)[1], BYTES_AT_ONCE):
                yield encoder.encode(texts[row_slice])

    encode_udf = arrow_udf(
        encode_batches, "struct<ids: array<int>, offsets: array<int>>"
    ).asNondeterministic()
    encoded = docs.withColumn("token_ids", encode_udf(sanitize_text(text)))
    return encoded.withColumns(
        {"token_ids": col("token_ids.ids"), "token_offsets": col("token_ids.offsets")}
    )


def decode(
    encoded: DataFrame, ranks: Ranks, token_ids: Column | str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary `decoded` column.

    A null or empty list decodes to empty bytes. Null and out-of-vocabulary ids are skipped. Other columns pass
    through.
    """
    vocabulary = encoded.sparkSession.sparkContext.broadcast(dict(ranks))

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = _tokens_by_id(vocabulary.value)
        unk_id = len(tokens) - 1
        for id_lists in batches:
            offsets = id_lists.offsets.to_numpy()
            for row_slice in slices_by_size(offsets, BYTES_AT_ONCE // 4):
                ids = id_lists[row_slice].flatten().fill_null(unk_id).to_numpy()
                data, token_offsets = flatten_bytes(
                    tokens.take(np.where((ids >= 0) & (ids < unk_id), ids, unk_id))
                )
                row_offsets = (
                    offsets[row_slice.start : row_slice.stop + 1]
                    - offsets[row_slice.start]
                )
                yield unflatten_bytes(data, token_offsets[row_offsets]).cast(
                    pa.binary()
                )

    ids = coalesce(token_ids, F.array()).cast("array<int>")
    return encoded.withColumn("decoded", arrow_udf(decode_batches, "binary")(ids))


def merge_pairs(piece: bytes, ranks: Ranks) -> list[int]:
    """Return a piece's token ids by merging the lowest-ranked adjacent pair until no pair is in the vocabulary."""
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    # Parts form a linked list indexed by start offset. A part merged into its predecessor has its end set to None.
    part_ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, i, i + 1, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if part_ends[start] != middle or part_ends[middle] != end:
            continue
        part_ends[start], part_ends[middle], prev_starts[end] = end, None, start
        if start and (rank := get_rank(piece[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], start, end))
        if end < size and (rank := get_rank(piece[start : part_ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, end, part_ends[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(part_ends) if end]


class _MergeCache(dict):
    """Cache of token ids per piece, packed as 32-bit integers. All entries are evicted when it is full."""

    def __init__(self, ranks: Ranks):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: bytes) -> bytes:
        packed_ids = array("i", merge_pairs(piece, self.ranks)).tobytes()
        if len(piece) <= MAX_CACHED_PIECE_BYTES:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = packed_ids
        return packed_ids


class _Encoder:
    """Batch encoder that converts only the distinct pieces of its texts to Python objects."""

    def __init__(self, ranks: Ranks, splitter: Pretokenizer):
        self.splitter = splitter
        self.merged = _MergeCache(ranks)
        self.token_lengths = np.diff(flatten_bytes(_tokens_by_id(ranks))[1])

    def encode(self, texts: pa.Array) -> pa.StructArray:
        data, text_offsets = flatten_bytes(texts)
        piece_offsets = self.splitter.piece_offsets(data, text_offsets)
        pieces = unflatten_bytes(data, piece_offsets).dictionary_encode()
        distinct_pieces = pieces.dictionary.to_numpy(zero_copy_only=False)
        packed_ids = pa.array(
            [self.merged[piece] for piece in distinct_pieces], pa.large_binary()
        )
        id_bytes, id_offsets = flatten_bytes(packed_ids.take(pieces.indices))

        ids = id_bytes.view(np.int32)
        row_offsets = (
            id_offsets[np.searchsorted(piece_offsets, text_offsets)] // ids.itemsize
        ).astype(np.int32)
        lengths = self.token_lengths[ids]
        starts = (
            np.cumsum(lengths)
            - lengths
            - np.repeat(text_offsets[:-1], np.diff(row_offsets))
        )
        list_arrays = [
            pa.ListArray.from_arrays(row_offsets, values)
            for values in (ids, starts.astype(np.int32))
        ]
        return pa.StructArray.from_arrays(list_arrays, ["ids", "offsets"])


def _tokens_by_id(ranks: Ranks) -> pa.Array:
    """Return token bytes indexed by id, with a trailing empty entry for unknown ids."""
    tokens = [b""] * (max(ranks.values()) + 2)
    for token, rank in ranks.items():
        tokens[rank] = token
    return pa.array(tokens, pa.large_binary())
