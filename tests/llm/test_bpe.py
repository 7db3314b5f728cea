"""Test pre-tokenization and BPE encoding against tiktoken, and the encode/decode round trip."""

import sys
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from claimloom.llm import bpe
from claimloom.llm.batches import flatten_bytes
from claimloom.llm.pretokenizer import BLANK, LETTER, NUMBER, pretokenizer
from tests.llm.brute_force import SPLIT_PATTERN, build_tiktoken_encoder
from tests.llm.corpus import assert_passed_through, documents, edge_case_rows

EDGE_CASE_TEXT = st.text(" \n\t\x1c\x85\u00a0''strevmldS1²é\u0301損🌀.!", max_size=24)


@settings(max_examples=600, deadline=None, database=None, derandomize=True)
@given(st.lists(EDGE_CASE_TEXT, max_size=4))
def test_pretokenizer_matches_split_pattern(texts):
    data, offsets = flatten_bytes(pa.array(texts, pa.string()))
    bounds = pairwise(pretokenizer().piece_offsets(data, offsets))
    pieces = [data[start:end].tobytes().decode() for start, end in bounds]
    assert pieces == [
        piece for text in texts for piece in regex.findall(SPLIT_PATTERN, text)
    ]


@pytest.mark.parametrize(
    ("kind", "pattern"), [(LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (BLANK, r"\s+")]
)
def test_code_point_classes_match_tiktoken(kind, pattern):
    all_chars = "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    )
    class_encoder = build_tiktoken_encoder(
        {bytes([byte]): byte for byte in range(256)}, pattern
    )
    expected = bytes(class_encoder.encode_ordinary(all_chars)).decode()
    assert "".join(map(chr, (pretokenizer().classes == kind).nonzero()[0])) == expected


def test_tokens_and_offsets_match_tiktoken_and_round_trip(spark, ranks, monkeypatch):
    monkeypatch.setattr(bpe, "BYTES_AT_ONCE", 700)
    monkeypatch.setattr(bpe, "CACHED_PIECES", 50)
    rows = [
        *edge_case_rows(),
        (1, "It's   they'll\n\n 'd <|endoftext|> 12345 aaaaaaa   "),
        (2, " " * 3001),
        (3, "ab" * 2000),
    ]
    encoded = bpe.decode(
        bpe.encode(documents(spark, rows).coalesce(2), ranks), ranks
    ).collect()
    reference_encoder = build_tiktoken_encoder(ranks)

    assert len(encoded) == len(rows)
    for row in encoded:
        text = row.text or ""
        assert row.token_ids == reference_encoder.encode_ordinary(text)
        lengths = map(len, reference_encoder.decode_tokens_bytes(row.token_ids))
        assert row.token_offsets == list(accumulate(lengths, initial=0))[:-1]
        assert row.decoded == text.encode()
    assert_passed_through(encoded[0], "token_ids", "decoded")


def test_replaces_invalid_utf8_and_skips_unknown_token_ids(spark, ranks):
    invalid_utf8_df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    assert (
        bpe.decode(bpe.encode(invalid_utf8_df, ranks), ranks).first().decoded
        == "a\ufffdb".encode()
    )
    token_ids_df = spark.createDataFrame(
        [(None,), ([-1, None, ranks[b"a"], 10**6],)], "token_ids array<int>"
    ).coalesce(1)
    assert [row.decoded for row in bpe.decode(token_ids_df, ranks).collect()] == [
        b"",
        b"a",
    ]


def test_handles_empty_input_and_rejects_incomplete_vocabulary(no_documents, ranks):
    assert bpe.decode(bpe.encode(no_documents, ranks), ranks).collect() == []
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.encode(no_documents, {b"a": 0})
