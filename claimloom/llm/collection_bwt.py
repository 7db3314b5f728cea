"""Column-wise Burrows-Wheeler transform (BWT) and longest common prefix (LCP) construction for many short strings.

Implements the algorithm of Bauer, Cox, Rosone and Sciortino, "Lightweight LCP construction for next-generation
sequencing datasets" (WABI 2012). Each iteration extends every string's current suffix one symbol to the left. It reads
the partial BWT from a file page by page, merges in the new entries, and writes the next file. The same pass computes
the inputs for the next iteration: each new suffix's insert position and its LCP with both neighbours.

Strings are left-aligned, so shorter ones start in later iterations and all finish together. As a result, no byte
value has to be reserved as an end marker.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs

PAGE_ENTRIES = 1 << 18
# Each entry packs the symbol preceding its suffix into the low byte, and the LCP with the previous suffix into the
# higher bits.
SYMBOL_BITS = 8
SYMBOLS = 1 << SYMBOL_BITS
_ALL_SYMBOLS = np.arange(SYMBOLS, dtype=np.uint8)


class CollectionBwt(NamedTuple):
    """The BWT symbols and LCP values for all suffixes in sorted order.

    Empty suffixes sort first. `whole_strings` holds the position of each full-length suffix, whose symbol is undefined.
    """

    symbols: np.ndarray
    common_prefixes: np.ndarray
    whole_strings: np.ndarray

    def suffix_places(self) -> Iterator[np.ndarray]:
        """Yield the sorted position of each string's suffix at offset 0, 1, and so on; undefined past its end."""
        valid_positions = np.delete(
            np.arange(len(self.symbols), dtype=np.int32), self.whole_strings
        )
        sorted_by_symbol = valid_positions[
            np.argsort(self.symbols[valid_positions], kind="stable")
        ]
        inverse_lf_mapping = np.concatenate(
            [np.zeros(len(self.whole_strings), np.int32), sorted_by_symbol]
        )
        positions = self.whole_strings
        while True:
            yield positions
            positions = inverse_lf_mapping[positions]


class _Insertions(NamedTuple):
    """One iteration's new suffixes in sorted order: string indices, insert positions and LCPs with both neighbours."""

    strings: np.ndarray
    places: np.ndarray
    above: np.ndarray
    below: np.ndarray


def build_bwt(
    data: np.ndarray, offsets: np.ndarray, max_lcp: int, work_folder: str
) -> CollectionBwt:
    """Build the BWT and LCP array for one or more concatenated non-empty strings. LCPs are capped at `max_lcp`.

    `work_folder` is a URI. Intermediate files are written to a temporary subfolder that is deleted afterwards.
    """
    lengths = np.diff(offsets)
    entry_type = np.min_scalar_type((max_lcp + 1) << SYMBOL_BITS)
    pending = _Insertions(*np.zeros((4, 0), np.int64))
    size = 0
    with _temp_folder(work_folder) as temp_fs:
        temp_fs.open_output_stream(f"column-{lengths.max() + 1}").close()
        for column in range(lengths.max(), -1, -1):
            inserts = _add_empty_suffixes(pending, np.flatnonzero(lengths == column))
            symbols = data[offsets[inserts.strings] + column - 1]
            size += len(symbols)
            scan = _InsertionScan(symbols)
            prev_path = f"column-{column + 1}"
            with temp_fs.open_input_stream(
                prev_path
            ) as source, temp_fs.open_output_stream(f"column-{column}") as sink:
                for page, insert_slice, positions in _iter_merged_pages(
                    source, entry_type, size, inserts, symbols
                ):
                    sink.write(page)
                    scan.add_page(page, insert_slice, positions)
            temp_fs.delete_file(prev_path)
            pending = scan.next_insertions(inserts.strings, max_lcp)
        with temp_fs.open_input_stream("column-0") as final_file:
            entries = np.frombuffer(final_file.read(), entry_type)
    return CollectionBwt(
        entries.astype(np.uint8),
        entries >> SYMBOL_BITS,
        inserts.places[np.argsort(inserts.strings)],
    )


@contextmanager
def _temp_folder(work_folder: str) -> Iterator[fs.FileSystem]:
    """Yield a unique temporary folder so that files from retried or speculative task attempts never collide."""
    filesystem, path = fs.FileSystem.from_uri(
        f"{work_folder.replace('s3a://', 's3://', 1)}/{uuid4().hex}"
    )
    filesystem.create_dir(path)
    try:
        yield fs.SubTreeFileSystem(path, filesystem)
    finally:
        filesystem.delete_dir(path)


def _add_empty_suffixes(pending: _Insertions, new_strings: np.ndarray) -> _Insertions:
    """Insert an empty suffix for each new string, after the existing empty suffixes and before all non-empty ones."""
    num_existing = len(pending.strings)
    zeros = np.zeros(len(new_strings), np.int64)
    empty_suffixes = _Insertions(
        new_strings, num_existing + np.arange(len(new_strings)), zeros, zeros
    )
    shifted = pending._replace(places=pending.places + num_existing + len(new_strings))
    return _Insertions(*map(np.concatenate, zip(empty_suffixes, shifted)))


def _iter_merged_pages(
    source: pa.NativeFile,
    entry_type: np.dtype,
    size: int,
    inserts: _Insertions,
    symbols: np.ndarray,
) -> Iterator[tuple[np.ndarray, slice, np.ndarray]]:
    """Yield each merged page, the slice of insertions it contains, and their positions within the page."""
    for page_start in range(0, size, PAGE_ENTRIES):
        page = np.empty(min(PAGE_ENTRIES, size - page_start), entry_type)
        insert_slice = slice(
            *np.searchsorted(inserts.places, [page_start, page_start + len(page)])
        )
        positions = inserts.places[insert_slice] - page_start
        is_existing = np.ones(len(page), bool)
        is_existing[positions] = False
        page[is_existing] = np.frombuffer(
            source.read((len(page) - len(positions)) * page.itemsize), entry_type
        )

        predecessor_slice = slice(
            *np.searchsorted(
                inserts.places, [page_start - 1, page_start + len(page) - 1]
            )
        )
        successors = inserts.places[predecessor_slice] + 1 - page_start
        page[successors] = inserts.below[predecessor_slice] << SYMBOL_BITS | page[
            successors
        ] & (SYMBOLS - 1)
        page[positions] = (
            inserts.above[insert_slice] << SYMBOL_BITS | symbols[insert_slice]
        )
        yield page, insert_slice, positions


class _SymbolRuns:
    """Run-length index of a page, ordered by symbol and then position. `first_of` maps each symbol to its first run."""

    def __init__(self, symbols: np.ndarray):
        self._edges = np.flatnonzero(
            np.concatenate([[True], symbols[1:] != symbols[:-1], [True]])
        )
        run_symbols = symbols.take(self._edges[:-1])
        self._order = np.argsort(run_symbols, kind="stable")
        self._numbers = np.empty(len(run_symbols), np.int32)
        self._numbers[self._order] = np.arange(len(run_symbols), dtype=np.int32)
        self.first_of = np.append(
            np.searchsorted(run_symbols, _ALL_SYMBOLS, sorter=self._order),
            len(run_symbols),
        )
        self.entries_before = np.cumulative_sum(
            np.diff(self._edges).take(self._order), include_initial=True
        )

    def around(self, places: np.ndarray) -> np.ndarray:
        return self._numbers[np.searchsorted(self._edges, places, "right") - 1].astype(
            np.int64
        )

    def starts(self, run_ids: np.ndarray) -> np.ndarray:
        return self._edges[self._order[run_ids]]

    def stops(self, run_ids: np.ndarray) -> np.ndarray:
        return self._edges[self._order[run_ids] + 1]


class _InsertionScan:
    """Accumulates the rank and LCP range minima of each inserted symbol during one pass.

    The rank among equal symbols determines the next suffix's position. That suffix's neighbours come from the previous
    and next occurrences of the symbol, and its LCP with each is one more than the minimum LCP in between.
    """

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.ranks, self.least_above, self.least_below = np.full((3, len(symbols)), -1)
        self.counts = np.zeros(SYMBOLS, np.int64)
        # Per symbol: the minimum LCP since its last occurrence, and that occurrence's insertion index; -1 if none.
        self.least_since, self.last_inserted = np.full((2, SYMBOLS), -1)

    def add_page(
        self, page: np.ndarray, insert_slice: slice, places: np.ndarray
    ) -> None:
        """Update ranks and LCP minima. BWT symbols cluster, so only runs are sorted and most neighbours are adjacent."""
        runs = _SymbolRuns(page.astype(np.uint8))
        padded = np.append(page, np.full(2, np.iinfo(page.dtype).max, page.dtype))

        def get_min_lcp(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
            return (
                np.minimum.reduceat(padded, np.column_stack([starts, stops]).ravel())[
                    ::2
                ]
                >> SYMBOL_BITS
            )

        def get_min_lcp_before(run_id: np.ndarray, symbol: np.ndarray) -> np.ndarray:
            is_first = run_id == runs.first_of[symbol]
            min_lcp = get_min_lcp(
                np.where(is_first, 0, runs.stops(run_id - 1)), runs.starts(run_id) + 1
            )
            return np.where(
                is_first, np.minimum(min_lcp, self.least_since[symbol]), min_lcp
            )

        symbols = self.symbols[insert_slice].astype(np.int64)
        run_ids = runs.around(places)
        symbol_offsets = runs.entries_before[runs.first_of]
        run_offset = places - runs.starts(run_ids)
        self.ranks[insert_slice] = (
            (self.counts - symbol_offsets[:-1])[symbols]
            + runs.entries_before[run_ids]
            + run_offset
        )

        lcp_above = self.least_above[insert_slice]
        lcp_below = self.least_below[insert_slice]
        lcp_above[:], lcp_below[:] = (
            padded[places] >> SYMBOL_BITS,
            padded[places + 1] >> SYMBOL_BITS,
        )
        at_run_start = np.flatnonzero(run_offset == 0)
        at_run_end = np.flatnonzero(places + 1 == runs.stops(run_ids))
        has_next_run = run_ids[at_run_end] + 1 < runs.first_of[symbols[at_run_end] + 1]
        recurring = at_run_end[has_next_run]
        last_in_page = at_run_end[~has_next_run]
        lcp_above[at_run_start] = get_min_lcp_before(
            run_ids[at_run_start], symbols[at_run_start]
        )
        lcp_below[recurring], lcp_below[last_in_page] = (
            get_min_lcp_before(run_ids[recurring] + 1, symbols[recurring]),
            -1,
        )

        page_symbols = np.flatnonzero(np.diff(runs.first_of))
        unresolved = page_symbols[self.last_inserted[page_symbols] >= 0]
        self.least_below[self.last_inserted[unresolved]] = get_min_lcp_before(
            runs.first_of[unresolved], unresolved
        )
        self.last_inserted[page_symbols] = -1
        self.last_inserted[symbols[last_in_page]] = insert_slice.start + last_in_page
        self.least_since = np.minimum(self.least_since, page.min() >> SYMBOL_BITS)
        last_run_stops = runs.stops(runs.first_of[page_symbols + 1] - 1)
        self.least_since[page_symbols] = get_min_lcp(
            last_run_stops, np.full(len(page_symbols), len(page) + 1)
        )
        self.counts += np.diff(symbol_offsets)

    def next_insertions(self, strings: np.ndarray, max_lcp: int) -> _Insertions:
        """Return insertions for the suffixes extended by one symbol, positioned relative to the non-empty suffixes."""
        positions = (np.cumsum(self.counts) - self.counts)[self.symbols] + self.ranks
        lcp_above, lcp_below = np.minimum(
            [self.least_above + 1, self.least_below + 1], max_lcp
        )
        order = np.argsort(self.symbols, kind="stable")
        return _Insertions(
            strings[order], positions[order], lcp_above[order], lcp_below[order]
        )
