"""Isotonic calibration: fit a non-decreasing mapping from raw model scores to the observed positive rate."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Calibration:
    """A piecewise linear calibration curve that is constant outside the range of its knots."""

    scores: np.ndarray
    probabilities: np.ndarray

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.probabilities)

    def threshold(self, probability: float) -> float:
        """Return the lowest score calibrated to at least `probability`: inf if no score qualifies, -inf if all do."""
        index = int(np.searchsorted(self.probabilities, probability))
        if index in (0, len(self.scores)):
            return np.inf if index else -np.inf
        segment = slice(index - 1, index + 1)
        return float(
            np.interp(probability, self.probabilities[segment], self.scores[segment])
        )


def fit_isotonic(
    scores: np.ndarray, positives: np.ndarray, counts: np.ndarray
) -> Calibration:
    """Fit a calibration curve with the pool adjacent violators algorithm (PAVA).

    `positives` and `counts` give the number of positive and total examples per score. At least one score is required.
    """
    unique_scores, inverse = np.unique(scores, return_inverse=True)
    pools: list[tuple[float, float, float, float]] = []
    for score, num_positive, count in zip(
        unique_scores, np.bincount(inverse, positives), np.bincount(inverse, counts)
    ):
        min_score = score
        while pools and pools[-1][2] / pools[-1][3] >= num_positive / count:
            min_score, _, prev_positive, prev_count = pools.pop()
            num_positive, count = num_positive + prev_positive, count + prev_count
        pools.append((min_score, score, num_positive, count))
    knots = {
        bound: num_positive / count
        for min_score, max_score, num_positive, count in pools
        for bound in (min_score, max_score)
    }
    return Calibration(np.array(list(knots)), np.array(list(knots.values())))
