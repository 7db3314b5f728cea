"""Pipeline that turns raw documents into training tokens: filter, deduplicate, redact, mix and encode.

Each stage consumes the previous stage's output. All but the last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from claimloom.llm import queries
from claimloom.llm.frames import read_table
from claimloom.llm.mixing import assign_cyclic_weights, mix_sources
from claimloom.llm.pii import redact
from claimloom.llm.quality_classifier import filter_by_quality, with_statistics
from claimloom.llm.simhash import drop_near_duplicates
from claimloom.sources.scratch import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or are rejected by a quality classifier trained on the labels in `sf_dir`."""
    return filter_by_quality(
        docs,
        queries.fit_default_quality_model(with_statistics(docs), sf_dir),
        queries.MIN_QUALITY_SCORE,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with a placeholder and recompute `n_chars`. No rows are dropped, and null text stays null."""
    return redact(docs, queries.fit_default_detector(spark)).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count. Repeated documents keep their id."""
    return mix_sources(
        docs,
        assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS),
        most_copies=queries.MAX_COPIES,
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded text."""
    return queries.tokenize_with_digests(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii_redaction", redact_personal_data),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in `sf_dir`, materializing each stage's output in shared storage."""
    docs = read_table(spark, sf_dir, "documents", spread_by="doc_id")
    for _, transform_fn in STAGES:
        docs = stage(transform_fn(spark, docs, sf_dir))
    return docs
