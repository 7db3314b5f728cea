"""A quality classifier: kernel ridge regression on document statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, NIPS 2007) approximate a Gaussian kernel, reducing the fit to a fixed-size
linear system. Each partition computes partial sums of the normal equations, Spark aggregates them, and only the totals
are collected. The model therefore trains on every labelled document without shuffling any text.
"""

import math
import string
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, pmod, posexplode, stddev_pop, xxhash64

from claimloom.llm.batches import make_row_udf
from claimloom.llm.expressions import sanitize_text
from claimloom.llm.isotonic import Calibration, fit_isotonic
from claimloom.operators.joins import join_skewed
from claimloom.sources.scratch import stage, staging_scope

# ASCII character classes whose relative frequencies are used as statistics.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:",
    "!?",
    "#*$%&|<>{}[]\\^~=+_@/",
)
_CLASS_OF_BYTE = np.array(
    [[chr(byte) in members for byte in range(256)] for members in CHARACTER_CLASSES],
    float,
)
SHORT_WORD_LENGTH = 3
# Lexical diversity is measured per chunk of this many words, and length features saturate beyond it. Otherwise a very
# long document would be out of distribution because of its length alone.
CHUNK_WORDS = 200

# Floor on the standard deviation used for scaling, so a rare but harmless feature cannot dominate the others.
MIN_SPREAD = 0.1
# Histogram bin width for calibrating raw scores.
BIN_WIDTH = 1 / 512
EXAMPLES_PER_BATCH = 2048


def document_statistics(text: str) -> list[float] | None:
    """Return log-transformed sizes and square-root-transformed ratios for the full text, or None if it has no words."""
    words = text.split()
    if not words:
        return None
    lines = [line for line in text.split("\n") if line.strip()]
    chunks = [
        words[start : start + CHUNK_WORDS]
        for start in range(0, len(words), CHUNK_WORDS)
    ]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    byte_counts = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    word_counts = (
        sum(len(set(chunk)) for chunk in chunks),
        sum(len(set(zip(chunk, chunk[1:]))) + 1 for chunk in chunks),
        max(Counter(words).values()),
        sum(map(str.__eq__, words, words[1:])),
        np.count_nonzero(lengths <= SHORT_WORD_LENGTH),
        sum(map(str.isalpha, words)),
        sum(map(str.isupper, words)),
    )
    ratios = (
        *(count / len(words) for count in word_counts),
        *(_CLASS_OF_BYTE @ byte_counts / byte_counts.sum()),
        1 - len(set(lines)) / len(lines),
    )
    saturated_sizes = (
        size / (size + CHUNK_WORDS) for size in (len(words), len(words) / len(lines))
    )
    sizes = (*saturated_sizes, lengths.mean(), 1 + lengths.std())
    return [*map(math.log, sizes), *map(math.sqrt, ratios)]


@dataclass(frozen=True)
class FourierFeatures:
    """A random feature map whose inner products approximate a Gaussian kernel over standardised statistics."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, stddev: np.ndarray, count: int, seed: int
    ) -> "FourierFeatures":
        """Sample random frequencies. The bandwidth is a standardised example's typical distance from the centre."""
        scale = np.maximum(stddev, MIN_SPREAD) * math.sqrt(len(centre))
        return cls(
            centre,
            np.random.default_rng(seed).standard_normal((len(centre), count // 2))
            / scale[:, None],
        )

    @property
    def size(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Return cosine and sine features for each frequency, followed by a constant intercept column."""
        phases = (statistics - self.centre) @ self.frequencies
        features = np.hstack([np.cos(phases), np.sin(phases)]) / math.sqrt(
            phases.shape[1]
        )
        return np.hstack([features, np.ones((len(phases), 1))])


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. `features` is None if there were no training examples."""

    features: FourierFeatures | None = None
    weights: np.ndarray | None = None
    calibration: Calibration | None = None

    def probability(self, statistics: list[float] | None) -> float:
        if statistics is None:
            return 0.0
        if self.features is None:
            return 0.5
        return float(
            self.calibration(self.features(np.array([statistics])) @ self.weights)[0]
        )


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add a `statistics` column computed from the full `text`, or null if it has no words.

    Reading the texts dominates the cost. To fit and score the same documents, stage this result and use it for both.
    """
    return docs.withColumn(
        "statistics",
        make_row_udf(document_statistics, "array<double>")(sanitize_text("text")),
    )


def score_quality(stats_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability that a document is high quality, to the output of `with_statistics`.

    Null texts and texts without words score 0. An untrained model gives all others 0.5. Identical texts get identical
    scores, and each input row produces one output row. Other columns pass through; an existing `score` is replaced.
    """
    return stats_df.withColumn(
        "score", make_row_udf(model.probability, "double")("statistics")
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Keep rows whose `text` would score at least `min_score` in `score_quality`. Columns are unchanged."""
    score_udf = make_row_udf(
        lambda text: model.probability(document_statistics(text)), "double"
    )
    return docs.where(score_udf(sanitize_text("text")) >= min_score)


def fit_quality_model(
    stats_df: DataFrame,
    labels: DataFrame,
    num_features: int = 256,
    reg_param: float = 0.1,
    num_folds: int = 4,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on the output of `with_statistics` joined to `labels` (`doc_id`, `quality` of 0 or 1).

    The normal equations are accumulated separately for each of `num_folds` folds. Calibration then uses out-of-fold
    scores, so each example is scored by a model trained on neither it nor its duplicates.

    Null ids, null labels and texts without words are excluded. Multiple labels for an id are averaged, and duplicate
    documents count once per occurrence. Other columns are ignored.
    """
    mean_labels = (
        labels.groupBy("doc_id")
        .agg(avg((col("quality") > 0).cast("double")).alias("label"))
        .dropna()
    )
    stats_df = stats_df.select("doc_id", "statistics").dropna()
    fold = pmod(xxhash64("statistics"), num_folds).alias("fold")
    with staging_scope():
        examples = stage(
            join_skewed(stats_df, mean_labels, ["doc_id"]).select(
                "statistics", "label", fold
            )
        )
        values = examples.select(posexplode("statistics").alias("place", "value"))
        moments = sorted(
            values.groupBy("place").agg(avg("value"), stddev_pop("value")).collect()
        )
        if not moments:
            return QualityModel()
        _, centre, stddev = np.array(moments).T
        feature_map = FourierFeatures.draw(centre, stddev, num_features, seed)

        equations_by_fold = _build_normal_equations(examples, feature_map, num_folds)
        total = equations_by_fold.sum(axis=0)
        held_out_weights = np.array(
            [
                _solve_ridge(total - held_out, reg_param)
                for held_out in equations_by_fold
            ]
        )
        return QualityModel(
            feature_map,
            _solve_ridge(total, reg_param),
            _calibrate(examples, feature_map, held_out_weights),
        )


def _build_normal_equations(
    examples: DataFrame, feature_map: FourierFeatures, num_folds: int
) -> np.ndarray:
    """Compute the augmented matrix [Z'Z | Z'y] for each fold. Each matrix row is aggregated independently."""
    shape = (num_folds, feature_map.size, feature_map.size + 1)
    schema = "equation long, terms array<double>"

    def to_record_batch(equation_ids: np.ndarray, terms: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "equation": equation_ids,
                "terms": pa.array(list(terms), pa.list_(pa.float64())),
            }
        )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for features, labels, fold_ids in _iter_feature_batches(batches, feature_map):
            for fold_id in np.unique(fold_ids):
                in_fold = fold_ids == fold_id
                sums[fold_id] += features[in_fold].T @ np.column_stack(
                    [features[in_fold], labels[in_fold]]
                )
        if sums.any():
            yield to_record_batch(
                np.arange(num_folds * feature_map.size), sums.reshape(-1, shape[2])
            )

    def merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
        terms = _to_matrix(partial_sums["terms"].combine_chunks()).sum(
            axis=0, keepdims=True
        )
        return pa.Table.from_batches(
            [to_record_batch(partial_sums["equation"].to_numpy()[:1], terms)]
        )

    totals = (
        examples.mapInArrow(sum_partition, schema)
        .groupBy("equation")
        .applyInArrow(merge_partial_sums, schema)
    )
    return np.array([terms for _, terms in sorted(totals.collect())]).reshape(shape)


def _solve_ridge(equations: np.ndarray, reg_param: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + reg_param * np.eye(len(equations)), equations[:, -1]
    )


def _calibrate(
    examples: DataFrame, feature_map: FourierFeatures, held_out_weights: np.ndarray
) -> Calibration:
    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for features, labels, fold_ids in _iter_feature_batches(batches, feature_map):
            raw_scores = np.clip(
                (features * held_out_weights[fold_ids]).sum(axis=1), -1, 2
            )
            yield pa.record_batch(
                {"raw": np.rint(raw_scores / BIN_WIDTH) * BIN_WIDTH, "label": labels}
            )

    scored_df = examples.mapInArrow(score_partition, "raw double, label double")
    return fit_isotonic(
        *np.array(
            scored_df.groupBy("raw").agg(F.sum("label"), F.count("*")).collect()
        ).T
    )


def _iter_feature_batches(
    batches: Iterator[pa.RecordBatch], feature_map: Callable
) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in batches:
        for start in range(0, batch.num_rows, EXAMPLES_PER_BATCH):
            chunk = batch.slice(start, EXAMPLES_PER_BATCH)
            yield feature_map(_to_matrix(chunk["statistics"])), chunk[
                "label"
            ].to_numpy(), chunk["fold"].to_numpy()


def _to_matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(len(rows), -1)
