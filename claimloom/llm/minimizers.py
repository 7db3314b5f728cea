"""Split texts into overlapping segments so that identical byte windows always get the same partition key.

A window's anchor is its minimizer (Roberts et al., 2004): the fixed-length substring with the smallest hash, taking the
leftmost on ties. It depends only on the window's bytes. Consecutive windows with the same anchor form a segment.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import xxhash

WINDOWS_AT_ONCE = 1 << 16
_BYTE_HASHES = np.random.default_rng(0).integers(2**32, size=256, dtype=np.uint32)
_MULTIPLIER = np.uint32(0x9E3779B1)


class Segments(NamedTuple):
    """Parallel arrays of each segment's text index, byte offset in that text, window count, anchor hash and content hash.

    `lead` is the number of bytes before the anchor. Consecutive identical segments, which occur in periodic text,
    are run-length encoded as a single entry with the count in `repeats`.
    """

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    lead: np.ndarray
    anchor: np.ndarray
    content: np.ndarray
    repeats: np.ndarray


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, window_size: int, anchor_bytes: int
) -> Iterator[Segments]:
    """Yield segments covering each window of the concatenated texts exactly once. Memory use is independent of text length."""
    for chunk_start in range(0, len(data) - window_size + 1, WINDOWS_AT_ONCE):
        chunk = data[chunk_start : chunk_start + WINDOWS_AT_ONCE + window_size - 1]
        hashes = _sliding_reduce(
            _BYTE_HASHES.take(chunk), anchor_bytes, _combine_hashes
        )
        sort_keys = hashes.astype(np.int64) << 32 | np.arange(len(hashes))
        anchors = _sliding_reduce(
            sort_keys, window_size - anchor_bytes + 1, np.minimum
        ).astype(np.uint32)

        text_bounds = (
            offsets[
                slice(
                    *np.searchsorted(offsets, [chunk_start, chunk_start + len(chunk)])
                )
            ]
            - chunk_start
        )
        changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        splits = np.unique(
            np.concatenate(
                [[0, len(anchors)], changes, text_bounds, text_bounds - window_size + 1]
            ).clip(0, len(anchors))
        )
        text_indices = np.searchsorted(offsets, chunk_start + splits[:-1], "right") - 1
        in_bounds = chunk_start + splits[:-1] + window_size <= offsets[text_indices + 1]
        text_indices = text_indices[in_bounds]
        starts = splits[:-1][in_bounds]
        window_counts = np.diff(splits)[in_bounds]

        content_hashes = _hash_slices(
            chunk, starts, starts + window_counts + window_size - 1
        )
        run_starts = np.flatnonzero(
            (np.diff(text_indices, prepend=-1) != 0)
            | (np.diff(content_hashes, prepend=0) != 0)
        )
        anchor_starts = anchors[starts[run_starts]]
        yield Segments(
            text=text_indices[run_starts],
            start=chunk_start + starts[run_starts] - offsets[text_indices[run_starts]],
            windows=window_counts[run_starts],
            lead=anchor_starts - starts[run_starts],
            anchor=_hash_slices(chunk, anchor_starts, anchor_starts + anchor_bytes),
            content=content_hashes[run_starts],
            repeats=np.diff(run_starts, append=len(text_indices)),
        )


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values with `combine`, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left ^ left >> 15) * _MULTIPLIER + right


def _hash_slices(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    slices = map(
        data.tobytes().__getitem__, map(slice, starts.tolist(), stops.tolist())
    )
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, slices)), np.int64)
