"""Test that text statistics are exact and the robust covariance estimate is not biased by outliers."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from claimloom.llm.quality_rules import evaluate_quality, text_statistics
from claimloom.llm.robust_covariance import RobustCovariance, chi_squared_quantile
from tests.llm.brute_force import text_counts
from tests.llm.corpus import documents, junk, edge_case_rows, prose
from tests.support import to_multiset


def test_text_statistics_match_brute_force(spark):
    rng = Random(1)
    fragments = [
        "a",
        "a",
        "b",
        "#",
        "é🌀",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\u00a0",
        "\x0b",
        "\x1c",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 300))) for _ in range(150)]
    texts += [" ".join(rng.choices("ab", k=word_count)) for word_count in range(40)] + [
        row[1] for row in edge_case_rows()
    ]
    results = (
        documents(spark, enumerate(texts))
        .select("doc_id", text_statistics("text"))
        .collect()
    )
    assert [counts[:5] for _, counts in sorted(results)] == [
        text_counts(text) for text in texts
    ]


def test_robust_covariance_tolerates_one_third_outliers_per_population(spark):
    rng = np.random.default_rng(2)
    covariance = np.array([[4.0, 3.0, 0.0], [3.0, 4.0, 0.0], [0.0, 0.0, 0.0]])
    inliers = rng.multivariate_normal([0, 0, 0], covariance, 2000)
    samples = np.vstack([inliers, rng.normal([7, -7, 0], [0.8, 0.8, 0], (1000, 3))])
    points = pa.table(
        {"population": [1] * 3000 + [2] * 3000, "vector": [*samples, *(samples + 50)]}
    )
    estimates = (
        RobustCovariance([0.01, 0.01, 0.1]).fit(spark.createDataFrame(points)).collect()
    )

    assert len(estimates) == 2
    for population, centre, precision, log_determinant in estimates:
        scatter = np.linalg.inv(np.reshape(precision, (3, 3)))
        assert centre == pytest.approx([50 * (population - 1)] * 3, abs=0.15)
        assert scatter == pytest.approx(
            covariance + np.diag([0, 0, 0.01]), rel=0.15, abs=1e-3
        )
        assert log_determinant == pytest.approx(np.linalg.slogdet(scatter)[1])


def test_rejects_low_quality_text_unless_typical_for_source(spark):
    clean_rows = [
        (n, prose(n, 30 + n), "en", "web" if n < 195 else "rare") for n in range(200)
    ]
    corrupted_rows = [
        (200 + n, junk(n, 30 + n), "en", "web" if n < 38 else "rare") for n in range(40)
    ]
    tabular_rows = [
        (300 + n, " | ".join(prose(n, 30 + n).split()), "en", "tables")
        for n in range(60)
    ]
    rows = clean_rows + corrupted_rows + tabular_rows + edge_case_rows()
    results = evaluate_quality(documents(spark, rows)).collect()

    assert to_multiset(row[:6] for row in results) == to_multiset(
        (row[0], *text_counts(row[1])) for row in rows
    )
    assert to_multiset(
        [row.doc_id] for row in results if row.base_failed
    ) == to_multiset(zip([-1, -2, -3, None, -7, -10]))
    assert all(
        row.distance is None and row.kept is False for row in results if row.base_failed
    )
    assert {row.doc_id for row in results if not row.kept and not row.base_failed} == {
        row[0] for row in corrupted_rows
    }


def test_handles_empty_single_document_and_all_failing_inputs(spark, no_documents):
    assert evaluate_quality(no_documents).collect() == []
    assert evaluate_quality(documents(spark, [(1, prose(1))])).first().kept is True
    assert (
        evaluate_quality(documents(spark, [(1, "again " * 50)])).first().kept is False
    )


def test_chi_squared_quantiles_match_reference_values():
    quantiles = [
        chi_squared_quantile(*args) for args in [(0.95, 1), (0.5, 2), (0.975, 7)]
    ]
    assert quantiles == pytest.approx([3.8415, 1.3863, 16.0128], abs=1e-4)
