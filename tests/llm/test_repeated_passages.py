"""Test the BWT index against sorted suffixes, and passage removal against brute-force window counts."""

from itertools import pairwise
from os.path import commonprefix
from random import Random

import pyarrow as pa
import pytest

from claimloom.llm import collection_bwt, minimizers
from claimloom.llm.batches import flatten_bytes
from claimloom.llm.repeated_passages import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpus import assert_passed_through, documents, edge_case_rows, prose
from tests.support import to_multiset


def assert_matches_brute_force(actual, rows, window_size):
    expected = brute_force.remove_repeated_spans([row[1] for row in rows], window_size)
    assert any(spans and retained for spans, retained in expected)
    assert to_multiset(
        (row.doc_id, list(map(tuple, row.removed_spans)), bytes(row.kept))
        for row in actual
    ) == to_multiset((row[0], *result) for row, result in zip(rows, expected))


@pytest.mark.parametrize("page_entries", [3, 17, 1000])
@pytest.mark.parametrize(
    ("alphabet", "longest_prefix"), [(b"a", 300), (b"\x00\xff", 5), (b"abcdefg", 255)]
)
def test_bwt_and_lcp_array_match_sorted_suffixes(
    tmp_path, monkeypatch, page_entries, alphabet, longest_prefix
):
    monkeypatch.setattr(collection_bwt, "PAGE_ENTRIES", page_entries)
    rng = Random(page_entries)
    strings = [
        bytes(rng.choices(alphabet, k=rng.randint(1, 14))) for _ in range(12)
    ] * 2
    index = collection_bwt.build_bwt(
        *flatten_bytes(pa.array(strings)), longest_prefix, tmp_path.as_uri()
    )

    suffixes = sorted(
        (text[start:], n, start)
        for n, text in enumerate(strings)
        for start in range(len(text) + 1)
    )
    lcp_lengths = [
        min(len(commonprefix([left[0], right[0]])), longest_prefix)
        for left, right in pairwise(suffixes)
    ]
    assert index.common_prefixes.tolist() == [0, *lcp_lengths]
    for start, suffix_ranks in zip(range(15), index.suffix_places()):
        for text, rank in (
            (text, rank)
            for text, rank in zip(strings, suffix_ranks)
            if start <= len(text)
        ):
            assert suffixes[rank][0] == text[start:] and (
                start == 0 or index.symbols[rank] == text[start - 1]
            )
    assert not any(tmp_path.iterdir())


def test_removes_injected_passages_and_handles_edge_cases(spark):
    passage = prose("passage", 90)
    min_length_passage = prose("edge", 90).encode("ascii", "ignore").decode()[:200]
    rows = [
        *((n, f"{prose(n)} {passage[n * 7 :]} {prose(-n - 100)}") for n in range(12)),
        (20, f"<{min_length_passage}>"),
        (21, f"[{min_length_passage}]"),
        (22, f"({min_length_passage[:199]})"),
        (23, min_length_passage[:120]),
        (24, min_length_passage[120:]),
        (25, f"{prose(25)} 1 {prose(26)} 2 {prose(25)}"),
        (26, "é" + "ho " * 80 + "è"),
        *edge_case_rows(),
    ]
    actual = remove_repeated_passages(documents(spark, rows).coalesce(2)).collect()
    assert_matches_brute_force(actual, rows, 200)
    assert_passed_through(actual[0], "kept")


@pytest.mark.parametrize(
    ("anchor_bytes", "segments_per_block"), [(5, 1000), (3, 150), (2, 3)]
)
def test_result_is_independent_of_anchor_and_block_size(
    spark, monkeypatch, anchor_bytes, segments_per_block
):
    monkeypatch.setattr(minimizers, "WINDOWS_AT_ONCE", 101)
    rng = Random(9)
    rows = [
        (n, "".join(rng.choices("abé", [5, 5, 1], k=rng.randint(0, 120))))
        for n in range(70)
    ]
    result_df = remove_repeated_passages(
        documents(spark, rows).coalesce(2), 14, anchor_bytes, segments_per_block
    )
    assert_matches_brute_force(result_df.collect(), rows, 14)


def test_handles_empty_input_and_input_without_repeats(spark, no_documents):
    assert remove_repeated_passages(no_documents).collect() == []
    assert (
        remove_repeated_passages(documents(spark, [(1, prose(1))])).first().kept
        == prose(1).encode()
    )
