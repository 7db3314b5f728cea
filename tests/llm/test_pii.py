"""Test exact matching of well-formed PII and boosted-tree detection of obfuscated PII without false positives.

All names, addresses and numbers are synthetic.
"""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from claimloom.llm.boosting import fit_trees, margin_column, predict_margins
from claimloom.llm.pii import detect_pii, fit_detector, redact
from claimloom.llm.queries import fit_default_detector
from tests.llm.brute_force import find_pii_spans
from tests.llm.corpus import assert_passed_through, documents, edge_case_rows
from tests.support import to_multiset, physical_plan

# Sentences unlike the training data, mapped to PII values that only the boosted trees can detect.
OBFUSCATED_PII = {
    "Questions go to mira.olsen [at] example [dot] org, thanks": (
        "email",
        "mira.olsen [at] example [dot] org",
    ),
    "Schreibt an kontakt(at)beispiel.de oder kommt vorbei": (
        "email",
        "kontakt(at)beispiel.de",
    ),
    "ping tom at example dot com for access": ("email", "tom at example dot com"),
    "The attack came from 203[.]0[.]113[.]77 last night": ("ip", "203[.]0[.]113[.]77"),
    "Her router has 2001:db8:85a3::8a2e:370:7334 today": (
        "ip",
        "2001:db8:85a3::8a2e:370:7334",
    ),
    "I paid with 4000 1234 5678 9011, I think": ("card", "4000 1234 5678 9011"),
    "🌀 und dann 5500123456789013 eingeben": ("card", "5500123456789013"),
    "Ask for Sam on (202) 555-0143 after six": ("phone", "(202) 555-0143"),
    "Joignable au 01 99 00 12 34 le matin": ("phone", "01 99 00 12 34"),
    "Please call 2025550143 now": ("phone", "2025550143"),
}
NON_PII_TEXTS = [
    "Your order 4000123456789011 has shipped",
    "It happened on 2023-11-05 at 14:32:09, not on 05.11.2022",
    "The war of 1914-1918 cost 20 000 000 people their homes",
    "ISBN 978-3-16-148410-1 is out of print",
    "Pi is about 3.1415926535897931 and the epoch was 1700000000123",
    "Documentation is available at example.org and uses std::vector",
    "Upgrade to version 10.2.300.41 first",
    "We met at noon. Then we left at last.",
]


@pytest.fixture(scope="module")
def detector(spark):
    return fit_default_detector(spark)


def collect_spans(spark, detector, texts):
    spans_df = detect_pii(
        documents(spark, enumerate(texts)).coalesce(2), detector
    ).select("doc_id", "spans")
    return [spans for _, spans in sorted(spans_df.collect())]


def test_strict_spans_match_reference_patterns(spark, detector):
    rng = Random(6)
    fragments = [*"0123456789", *"....  -+()@_aé🌀", "255", "256"]
    fragments += ["a@b.c", "4111 1111 1111 1111", "+1 202 555 0100", "1.2.3.4"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(500)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.999.1.2.3",
        "0000000000001.2.3.4",
        "1 " * 20_000,
        "x@y" + ".z" * 20_000,
    ]
    texts += ["é a@b.cd 10.0.0.1 " * 3000]
    strict_spans = [
        [span[:3] for span in spans if span.strict]
        for spans in collect_spans(spark, detector, texts)
    ]
    assert strict_spans == [find_pii_spans(text) for text in texts]


def test_trees_detect_obfuscated_pii_without_false_positives(spark, detector):
    texts = [*OBFUSCATED_PII, *NON_PII_TEXTS]
    detections = {
        text: [
            (span.kind, text[span.start : span.end])
            for span in spans
            if not span.strict
        ]
        for text, spans in zip(texts, collect_spans(spark, detector, texts))
    }
    assert detections == {
        text: [value] for text, value in OBFUSCATED_PII.items()
    } | dict.fromkeys(NON_PII_TEXTS, [])


def test_redacts_only_whole_pii_values_without_shuffle_or_python_udf(spark, detector):
    redaction_cases = {
        "é🌀 ann@example.com, +1 (202) 555-0100 198.51.100.7.": "é🌀 [REDACTED], [REDACTED] [REDACTED].",
        "4111111111111111": "[REDACTED]",
        "see root@192.0.2.1 ß": "see [REDACTED] ß",
    }
    redacted_df = redact(
        documents(spark, [*enumerate(redaction_cases), *edge_case_rows()]).coalesce(2),
        detector,
    )
    rows = redacted_df.collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        [*enumerate(redaction_cases.values()), *(row[:2] for row in edge_case_rows())]
    )
    assert_passed_through(rows[0])
    assert not any(
        operator in physical_plan(redacted_df)
        for operator in ("Exchange", "Python", "Arrow")
    )


def test_handles_edge_case_rows_and_empty_input(spark, detector, no_documents):
    rows = detect_pii(
        documents(spark, edge_case_rows()).coalesce(2), detector
    ).collect()
    assert [row.spans for row in rows] == [[]] * len(edge_case_rows())
    assert_passed_through(rows[0], "spans")
    assert redact(no_documents, detector).collect() == []


def test_fit_detector_rejects_training_data_without_spans(spark):
    schema = "text string, spans array<struct<kind string, start int, end int>>"
    with pytest.raises(ValueError, match="no span"):
        fit_detector(spark.createDataFrame([(None, None)], schema))


def test_trees_learn_feature_interaction_and_spark_margins_match_numpy(spark):
    features = np.random.default_rng(3).integers(0, 6, (600, 4))
    labels = (features[:, 0] > 1) ^ (features[:, 2] > 3)
    trees = fit_trees(features[:400], labels[:400].astype(float), trees=20, depth=3)
    margins = predict_margins(trees, features[400:])
    assert ((margins > 0) == labels[400:]).all()
    features_df = spark.createDataFrame(pa.table({"features": list(features[400:])}))
    assert [
        row[0]
        for row in features_df.select(margin_column(trees, col("features"))).collect()
    ] == pytest.approx(margins)
