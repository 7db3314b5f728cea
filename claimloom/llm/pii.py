"""Detect and redact email addresses, IP addresses, card numbers and phone numbers using only Spark SQL.

Well-formed values that pass validation for their PII kind are always detected. Looser generators produce additional
candidates, such as obfuscated addresses, national phone formats and mistyped card numbers. Boosted trees score these
on format and context, and a candidate is accepted if its calibrated probability meets the threshold.

Detection is a single column expression, so a corpus is scanned in one pass with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    exists,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from claimloom.llm.boosting import Tree, fit_trees, margin_column, predict_margins
from claimloom.llm.expressions import (
    split_around_spans,
    bind,
    merge_spans,
    prefix_scan,
    sanitize_text,
)
from claimloom.llm.isotonic import fit_isotonic
from claimloom.llm.pii_candidates import (
    PII_KINDS,
    extract_features,
    generate_candidates,
)

# One in this many annotated texts is held out from training for calibration.
CALIBRATION_MODULUS = 4
# Minimum intersection over union (IoU) for a candidate to match an annotated span.
MIN_OVERLAP = 0.9


@dataclass(frozen=True)
class Detector:
    """Boosted trees and the minimum margin required to accept a candidate for each of `PII_KINDS`."""

    trees: list[Tree]
    thresholds: list[float]


def fit_detector(
    annotated: DataFrame, min_probability: float = 0.5, max_candidates: int = 100_000
) -> Detector:
    """Train a detector on `text` in which all PII is annotated in `spans` (`kind`, `start` and `end`).

    Training uses a hash-based sample of at most `max_candidates` candidates. Null `text` and `spans` are treated as
    empty. For PII kinds with no calibration examples, only well-formed values are detected.
    """
    non_strict = F.filter(
        generate_candidates(sanitize_text("text")),
        lambda candidate: ~candidate["strict"],
    )
    candidates = annotated.select(
        xxhash64("text").alias("draw"), "spans", explode(non_strict).alias("candidate")
    )
    candidate = col("candidate")
    is_positive = coalesce(
        exists("spans", lambda span: _matches_annotation(candidate, span)), lit(False)
    )
    is_holdout = pmod("draw", CALIBRATION_MODULUS) == 0
    example = concat(
        array(is_positive, is_holdout).cast("array<int>"), extract_features(candidate)
    )
    sample = (
        candidates.select("draw", example.alias("example"))
        .orderBy("draw", "example")
        .take(max_candidates)
    )
    if not sample:
        raise ValueError("The annotated texts hold no span to learn from")

    examples = np.array([row.example for row in sample])
    labels = examples[:, 0]
    holdout_mask = examples[:, 1] == 1
    features = examples[:, 2:]
    trees = fit_trees(features[~holdout_mask], labels[~holdout_mask])
    margins = predict_margins(trees, features)

    def calibrate_threshold(mask: np.ndarray) -> float:
        if not mask.any():
            return np.inf
        return fit_isotonic(margins[mask], labels[mask], np.ones(mask.sum())).threshold(
            min_probability
        )

    return Detector(
        trees,
        [
            calibrate_threshold(holdout_mask & (features[:, 0] == kind))
            for kind in range(len(PII_KINDS))
        ],
    )


def detect_pii(docs: DataFrame, detector: Detector) -> DataFrame:
    """Add a `spans` column of detected PII, sorted by start offset and then by kind in `PII_KINDS` order.

    Each span has a `kind`, `start` and `end` offsets in code points (end exclusive), the equivalent byte offsets, and
    `strict`, which is true for well-formed values and false for model predictions. Spans may overlap, but a predicted
    span is never contained in another span.

    Null or empty text has no spans, and texts are scanned in full regardless of length. Every input row, including
    duplicates, yields one output row. An existing `spans` column is replaced; other columns pass through.
    """
    return docs.withColumn("spans", pii_spans(sanitize_text("text"), detector))


def redact(
    docs: DataFrame, detector: Detector, marker: str = "[REDACTED]"
) -> DataFrame:
    """Replace the spans that `detect_pii` finds in `text` with `marker`, merging overlapping or adjacent spans.

    Text with no detected PII, including null text, is left unchanged, as are all other columns.
    """

    def to_byte_span(span: Column) -> Column:
        return struct(span["byte_start"].alias("start"), span["byte_end"].alias("end"))

    def replace_spans(spans: Column) -> Column:
        fragments = split_around_spans(
            sanitize_text("text").cast("binary"),
            merge_spans(transform(spans, to_byte_span)),
        )
        return when(
            size(spans) > 0, array_join(fragments.cast("array<string>"), marker)
        ).otherwise(col("text"))

    return docs.withColumn(
        "text", bind(pii_spans(sanitize_text("text"), detector), replace_spans)
    )


def pii_spans(text: Column, detector: Detector) -> Column:
    """Build the `spans` column expression used by `detect_pii`. `text` must be non-null."""

    def is_accepted(candidate: Column) -> Column:
        min_margin = lit(detector.thresholds)[candidate["kind"]]
        return candidate["strict"] | (
            margin_column(detector.trees, extract_features(candidate)) >= min_margin
        )

    def to_output_span(span: Column) -> Column:
        fields = (
            span[name].alias(name)
            for name in ("start", "end", "byte_start", "byte_end", "strict")
        )
        return struct(lit(list(PII_KINDS))[span["kind"]].alias("kind"), *fields)

    accepted = _sort_spans(
        F.filter(generate_candidates(text), is_accepted),
        lambda span: [span["start"], -span["end"], ~span["strict"]],
    )
    spans = _sort_spans(
        bind(accepted, _drop_covered_spans),
        lambda span: [span["start"], span["kind"], span["end"]],
    )
    return transform(spans, to_output_span)


def _sort_spans(spans: Column, key) -> Column:
    keyed = transform(
        spans, lambda span: struct(struct(*key(span)).alias("key"), span.alias("span"))
    )
    return sort_array(keyed)["span"]


def _drop_covered_spans(spans: Column) -> Column:
    """Drop non-strict spans contained in an earlier span. `spans` must be sorted by start, with enclosing spans first."""

    def filter_spans(running_max_end: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            return (
                span["strict"]
                | (index == 0)
                | (span["end"] > get(running_max_end, index - 1))
            )

        return F.filter(spans, should_keep)

    return bind(prefix_scan(spans["end"], greatest), filter_spans)


def _matches_annotation(candidate: Column, span: Column) -> Column:
    intersection = least(candidate["end"], span["end"]) - greatest(
        candidate["start"], span["start"]
    )
    union = greatest(candidate["end"], span["end"]) - least(
        candidate["start"], span["start"]
    )
    return (lit(list(PII_KINDS))[candidate["kind"]] == span["kind"]) & (
        intersection >= MIN_OVERLAP * union
    )
