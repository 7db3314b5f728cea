"""Queries that run each corpus operator on a full table with production settings and return comparable summary columns.

The input directory holds `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality), `pages`
(page_id, url, html) and `embeddings` (vec_id, embedding). See each operator for how it handles nulls, duplicate rows
and empty tables.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    transform,
)

from claimloom.llm import bpe
from claimloom.llm.expressions import utf8_bytes, word_count
from claimloom.llm.frames import read_table
from claimloom.llm.html_extraction import extract_main_text
from claimloom.llm.mixing import assign_cyclic_weights, plan_mix
from claimloom.llm.neighbours import nearest_by_inner_product
from claimloom.llm.pii import Detector, detect_pii, fit_detector
from claimloom.llm.pii_candidates import PII_KINDS
from claimloom.llm.pii_examples import generate_synthetic_examples
from claimloom.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
    with_statistics,
)
from claimloom.llm.quality_rules import evaluate_quality
from claimloom.llm.repeated_passages import remove_repeated_passages
from claimloom.llm.sharding import assign_shards
from claimloom.llm.simhash import find_near_duplicate_groups
from claimloom.sources.scratch import stage

NUM_SHARDS = 40
RECORD_HEADER_BYTES = 16
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SOURCE_WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
HOLDOUT_MODULUS = 5
MIN_QUALITY_SCORE = 0.3
QUERY_MODULUS = 20
NUM_NEIGHBOURS = 20
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
PASSAGE_BYTES = 200


def shard_assignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard, slot, record size and text checksum. Shard row counts differ by at most one."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return assign_shards(docs, NUM_SHARDS, tie_breakers=["text"]).select(
        "doc_id",
        (length(utf8_bytes("text")).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        crc32(utf8_bytes("text")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality checks for its language and source."""
    quality_df = evaluate_quality(_read_documents(spark, sf_dir))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return quality_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return tokenize_with_digests(_read_documents(spark, sf_dir)).drop("token_ids")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    word_counts = stage(
        _read_documents(spark, sf_dir).select(
            "doc_id", "source", word_count("text").alias("words")
        )
    )
    mix_plan = plan_mix(
        word_counts,
        assign_cyclic_weights(word_counts, SOURCE_WEIGHTS),
        most_copies=MAX_COPIES,
        size="words",
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, from a model trained without the held-out labels."""
    stats_df = stage(
        with_statistics(_read_documents(spark, sf_dir)).select("doc_id", "statistics")
    )
    scored_df = score_quality(stats_df, fit_default_quality_model(stats_df, sf_dir))
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each HTML page."""
    extracted_df = extract_main_text(
        read_table(spark, sf_dir, "pages", spread_by="page_id")
    )
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each `vec_id` divisible by 20, excluding self-matches."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_by_inner_product(
        vectors, vectors.where(col("vec_id") % QUERY_MODULUS == 0), NUM_NEIGHBOURS
    )


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, sf_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the byte and span counts of each document's repeated passages, with a digest of the remaining text."""
    deduplicated_df = remove_repeated_passages(
        _read_documents(spark, sf_dir).select("doc_id", "text"), PASSAGE_BYTES
    )
    size = length(utf8_bytes("text")).cast("long")
    return deduplicated_df.select(
        "doc_id",
        size.alias("n_bytes"),
        (size - length("kept")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans as kind:start:end, with per-kind counts and a digest of the strict matches."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_strict_spans(kind: str) -> Column:
        return (
            F.size(F.filter(strict_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    strict_spans = F.filter("spans", lambda span: span.strict)
    pii_df = detect_pii(_read_documents(spark, sf_dir), fit_default_detector(spark))
    digest = sha2(format_spans(strict_spans), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id",
        *map(count_strict_spans, PII_KINDS),
        digest,
        format_spans(col("spans")).alias("spans"),
    )


def fit_default_quality_model(stats_df: DataFrame, sf_dir: str) -> QualityModel:
    """Fit a quality classifier on document statistics and the labels in `sf_dir`, excluding held-out ids."""
    return fit_quality_model(
        stats_df,
        read_table(stats_df.sparkSession, sf_dir, "labels").where(~_is_held_out()),
    )


def fit_default_detector(spark: SparkSession) -> Detector:
    """Fit a PII detector on the built-in synthetic examples."""
    return fit_detector(generate_synthetic_examples(spark))


def tokenize_with_digests(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents and return `doc_id`, `n_tokens`, digests of the ids and decoded text, and `token_ids`.

    The rank file is read from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
    """
    ranks = bpe.read_ranks(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )
    return bpe.decode(bpe.encode(docs, ranks), ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents", spread_by="doc_id")


def _is_held_out() -> Column:
    """Return whether `doc_id` is in the holdout set. Null ids are neither held out nor used for training."""
    return coalesce(
        crc32(col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0, lit(False)
    )
