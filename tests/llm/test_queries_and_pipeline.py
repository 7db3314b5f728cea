"""Tests for query schemas and digests, and for each stage of the corpus pipeline."""

import os
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql.functions import col, length, when

import corpus_pipeline
from claimloom.llm import queries
from claimloom.llm.frames import read_table
from claimloom.sources.scratch import stage
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    junk,
    edge_case_rows,
    prose,
)
from tests.support import to_multiset


def sha256_hex(content):
    return sha256(
        content if isinstance(content, bytes) else content.encode()
    ).hexdigest()


def assert_columns(df, expected):
    columns = [tuple(column.split()) for column in expected.split(", ")]
    assert df.dtypes[: len(columns)] == columns
    return df.collect()


@pytest.fixture(scope="module")
def folder(test_data_dir):
    return os.path.join(test_data_dir, "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return dict(
        read_table(spark, folder, "documents").select("doc_id", "text").collect()
    )


def test_shard_assignment(spark, folder, texts):
    columns = "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int"
    rows = assert_columns(queries.shard_assignment(spark, folder), columns)
    expected = (
        (doc_id, len(text.encode()) + 16, crc32(text.encode()), "rows")
        for doc_id, text in texts.items()
    )
    assert to_multiset(row[:4] for row in rows) == to_multiset(expected)
    assert {row.shard for row in rows} == set(range(40))


def test_quality_outliers(spark, folder):
    count_columns = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
    rows = assert_columns(
        queries.quality_outliers(spark, folder),
        f"doc_id bigint, {count_columns}, base_failed boolean",
    )
    labels = dict(
        read_table(spark, folder, "labels").select("doc_id", "quality").collect()
    )
    matches = [
        row.kept == labels[row.doc_id]
        for row in rows
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(matches) > 0.95 * len(matches)


def test_bpe_round_trip(spark, folder, texts, ranks):
    columns = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    token_ids = dict(
        zip(
            texts,
            brute_force.build_tiktoken_encoder(ranks).encode_ordinary_batch(
                list(texts.values())
            ),
        )
    )
    expected = (
        (
            n,
            len(token_ids[n]),
            sha256_hex(",".join(map(str, token_ids[n]))),
            sha256_hex(text),
        )
        for n, text in texts.items()
    )
    assert to_multiset(
        assert_columns(queries.bpe_round_trip(spark, folder), columns)
    ) == to_multiset(expected)


def test_source_mix(spark, folder, texts):
    columns = (
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint"
    )
    rows = assert_columns(queries.source_mix(spark, folder), columns)
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (n, brute_force.text_counts(text)[0]) for n, text in texts.items()
    )
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        sum(row["size"] for row in rows)
    )
    assert all(row.taken <= 3 * row["size"] for row in rows)


def test_quality_scores_ignore_held_out_labels(spark, folder, tmp_path):
    rows = assert_columns(
        queries.quality_scores(spark, folder),
        "doc_id bigint, held_out boolean, score double",
    )
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)

    is_held_out = col("doc_id").isin([row.doc_id for row in rows if row.held_out])
    flipped_label = when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    read_table(spark, folder, "labels").withColumn(
        "quality", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, folder, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert to_multiset(queries.quality_scores(spark, str(tmp_path))) == to_multiset(
        rows
    )


def test_main_texts_and_nearest_neighbours(spark, folder):
    pages = assert_columns(
        queries.main_texts(spark, folder),
        "page_id bigint, url string, text string, n_chars bigint",
    )
    assert all(
        0 < len(page.text) == page.n_chars and "©" not in page.text for page in pages
    )
    neighbours = assert_columns(
        queries.nearest_neighbours(spark, folder),
        "query_id bigint, rank int, vec_id bigint",
    )
    assert (
        len(neighbours)
        == 20 * read_table(spark, folder, "embeddings").where("vec_id % 20 = 0").count()
    )


def test_simhash_components(spark, folder, texts):
    rows = assert_columns(
        queries.simhash_components(spark, folder), "doc_id bigint, fingerprint string"
    )
    ids = sorted(texts)
    fingerprints = [brute_force.fingerprint(texts[n]) for n in ids]
    roots = brute_force.find_components(fingerprints, 2)
    assert to_multiset(rows) == to_multiset(
        (n, f"{bits:016x}", ids[root])
        for n, bits, root in zip(ids, fingerprints, roots)
    )


def test_repeated_passages(spark, folder, texts):
    columns = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    results = zip(
        texts,
        map(len, map(str.encode, texts.values())),
        brute_force.remove_repeated_spans(texts.values(), 200),
    )
    expected = (
        (n, size, size - len(retained), len(spans), sha256_hex(retained))
        for n, size, (spans, retained) in results
    )
    assert to_multiset(
        assert_columns(queries.repeated_passages(spark, folder), columns)
    ) == to_multiset(expected)


def test_personal_data(spark, folder, texts):
    count_columns = "n_email bigint, n_ip bigint, n_card bigint, n_phone bigint"
    for row in assert_columns(
        queries.personal_data(spark, folder),
        f"doc_id bigint, {count_columns}, base_sha256 string",
    ):
        spans = brute_force.find_pii_spans(texts[row.doc_id])
        span_strings = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert row.base_sha256 == sha256_hex(",".join(span_strings)) and set(
            span_strings
        ) <= set(row.spans.split(","))


def write_corpus(spark, folder, rows, labels):
    documents(spark, rows).withColumn("n_chars", length("text").cast("long")).coalesce(
        2
    ).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").coalesce(1).write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_pipeline_stage_processes_previous_stage_output(spark, tmp_path, ranks):
    clean_rows = [(n, prose(n, 40 + n), "en", "abc"[n % 3]) for n in range(120)]
    low_quality_rows = [(200 + n, junk(n, 40 + n)) for n in range(48)]
    # The email address is synthetic.
    injected_rows = [
        (300, clean_rows[7][1].replace(" ", "  ", 1)),
        (301, f"{prose(301)} Write to ann@example.com now."),
    ]
    labels = [(n, 1) for n in range(100)] + [(200 + n, 0) for n in range(40)]
    folder = write_corpus(
        spark,
        tmp_path,
        clean_rows + low_quality_rows + injected_rows + edge_case_rows(),
        labels,
    )

    docs_df = read_table(spark, folder, "documents")
    stage_outputs = []
    for _, transform in corpus_pipeline.STAGES:
        assert docs_df.dtypes == read_table(spark, folder, "documents").dtypes
        docs_df = stage(transform(spark, docs_df, folder))
        stage_outputs.append(docs_df.collect())
    filtered, deduplicated, redacted, mixed, encoded = stage_outputs

    assert {row.doc_id for row in filtered} - {-7, -10} == {
        *range(120),
        300,
        301,
        None,
        -5,
        -6,
        -8,
    }
    assert to_multiset([row.doc_id] for row in filtered) - to_multiset(
        [row.doc_id] for row in deduplicated
    ) == to_multiset([[300], [-8]])
    (changed_row,) = set(redacted) - set(deduplicated)
    assert (
        changed_row.text == f"{prose(301)} Write to [REDACTED] now."
        and changed_row.n_chars == len(changed_row.text)
    )
    assert set(mixed) <= set(redacted) and max(to_multiset(mixed).values()) == 3
    assert_passed_through(mixed[0])
    decode = brute_force.build_tiktoken_encoder(ranks).decode
    assert to_multiset(
        (row.doc_id, decode(row.token_ids)) for row in encoded
    ) == to_multiset(row[:2] for row in mixed)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
