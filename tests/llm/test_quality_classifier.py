"""Test that the quality classifier solves ridge regression exactly and classifies held-out documents correctly."""

import numpy as np
import pytest

from claimloom.llm.isotonic import fit_isotonic
from claimloom.llm.quality_classifier import (
    FourierFeatures,
    document_statistics,
    fit_quality_model,
    filter_by_quality,
    score_quality,
    with_statistics,
)
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    junk,
    edge_case_rows,
    prose,
)

LABEL_SCHEMA = "doc_id long, quality int"


def make_labelled_data(ids):
    """Generate (doc_id, text, quality) examples in which every fifth document is low quality."""
    return [
        (n, (prose if n % 5 else junk)(n, 20 + n % 150), int(n % 5 > 0)) for n in ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    examples = make_labelled_data(range(400))
    labels = [(n, quality) for n, _, quality in examples] + [
        (1, 1),
        (2, None),
        (None, 0),
        (-1, 1),
        (9999, 0),
    ]
    docs_df = documents(
        spark, [example[:2] for example in examples] + edge_case_rows()
    ).repartition(3)
    return fit_quality_model(
        with_statistics(docs_df), spark.createDataFrame(labels, LABEL_SCHEMA)
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).standard_normal((30, 4))
    features = FourierFeatures.draw(np.zeros(4), np.ones(4), count=8000, seed=0)(
        points
    )[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / (2 * 4))
    assert features @ features.T == pytest.approx(kernel, abs=0.05)


def test_aggregated_normal_equations_match_full_ridge_solution(model):
    _, texts, labels = zip(*make_labelled_data(range(400)))
    features = model.features(np.array(list(map(document_statistics, texts))))
    expected = np.linalg.solve(
        features.T @ features + 0.1 * np.eye(features.shape[1]), features.T @ labels
    )
    assert model.weights == pytest.approx(expected, abs=1e-8)


def test_classifies_held_out_documents(spark, model):
    held_out = make_labelled_data(range(1000, 1200))
    accepted_rows = filter_by_quality(
        documents(spark, [row[:2] for row in held_out]).coalesce(2), model, 0.3
    ).collect()
    assert {row.doc_id for row in accepted_rows} == {
        n for n, _, quality in held_out if quality
    }
    assert_passed_through(accepted_rows[0])


def test_edge_case_rows_get_valid_probabilities(spark, model):
    scored = score_quality(
        with_statistics(documents(spark, edge_case_rows()).coalesce(2)), model
    ).collect()
    assert len(scored) == len(edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert {row.score for row in scored if not (row.text or "").split()} == {0}
    assert all(row.score > 0.3 for row in scored if row.doc_id in (-5, -6, -8))
    assert_passed_through(scored[0], "score")


def test_empty_training_set_gives_neutral_score_to_non_empty_text(spark, no_documents):
    untrained_model = fit_quality_model(
        with_statistics(no_documents), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert score_quality(with_statistics(no_documents), untrained_model).collect() == []
    assert [
        untrained_model.probability(document_statistics(text)) for text in ("words", "")
    ] == [0.5, 0]


def test_calibration_pools_adjacent_violators():
    calibration = fit_isotonic(
        np.array([3.0, 0, 1, 2, 2]),
        np.array([2.0, 0, 1, 0, 1]),
        np.array([2.0, 1, 1, 2, 1]),
    )
    assert calibration(np.array([-5, 0, 0.5, 1, 2, 3, 9])).tolist() == [
        0,
        0,
        0.25,
        0.5,
        0.5,
        1,
        1,
    ]
    assert [
        calibration.threshold(probability) for probability in (0, 0.5, 0.75, 1.5)
    ] == [-np.inf, 1, 2.5, np.inf]
