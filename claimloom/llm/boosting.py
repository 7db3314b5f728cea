"""Gradient-boosted trees for binary classification, trained on a small sample and scored as a Spark SQL expression.

Trees are grown greedily on the second-order approximation of the logistic loss (Friedman, 2001; Chen and Guestrin, KDD
2016). Features are small non-negative integers, so the split search is exhaustive.
"""

import json
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, lit, sequence

from claimloom.llm.expressions import bind

FOREST_SCHEMA = (
    "array<struct<features array<int>, thresholds array<int>, leaves array<double>>>"
)


class Tree(NamedTuple):
    """A complete binary tree in level order. A row takes the right branch if its feature exceeds the threshold."""

    features: list[int]
    thresholds: list[int]
    leaves: list[float]


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int = 80,
    depth: int = 4,
    learning_rate: float = 0.3,
    l2: float = 1.0,
) -> list[Tree]:
    """Fit a boosted ensemble, training each tree on the residual errors of the previous trees."""
    ensemble, margins = [], np.zeros(len(labels))
    for _ in range(trees):
        probabilities = 1 / (1 + np.exp(-margins))
        gradients = probabilities - labels
        hessians = probabilities * (1 - probabilities)
        tree = Tree([], [], [])
        nodes = np.zeros(len(labels), np.int64)
        for level in range(depth):
            split_features, thresholds = _find_best_splits(
                features, nodes, 2**level, gradients, hessians, l2
            )
            nodes = 2 * nodes + (
                features[np.arange(len(nodes)), split_features[nodes]]
                > thresholds[nodes]
            )
            tree.features.extend(split_features.tolist())
            tree.thresholds.extend(thresholds.tolist())
        leaves = (
            -learning_rate
            * np.bincount(nodes, gradients, 2**depth)
            / (np.bincount(nodes, hessians, 2**depth) + l2)
        )
        tree.leaves.extend(leaves.round(4).tolist())
        margins += np.take(tree.leaves, nodes)
        ensemble.append(tree)
    return ensemble


def predict_margins(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    """Predict the log odds for each row of a feature matrix."""
    margins = np.zeros(len(features))
    for tree in trees:
        nodes = np.zeros(len(features), np.int64)
        for _ in range(len(tree.features).bit_length()):
            values = features[np.arange(len(nodes)), np.take(tree.features, nodes)]
            nodes = 2 * nodes + 1 + (values > np.take(tree.thresholds, nodes))
        margins += np.take(tree.leaves, nodes - len(tree.features))
    return margins


def margin_column(trees: list[Tree], features: Column) -> Column:
    """Return the log odds for a feature array. The trees are a literal, so generated code doesn't grow with them."""
    trees_json = json.dumps([tree._asdict() for tree in trees], separators=(",", ":"))
    forest = from_json(lit(trees_json), FOREST_SCHEMA)
    num_splits = len(trees[0].features)
    levels = sequence(lit(1), lit(num_splits.bit_length()))

    def sum_leaf_values(values: Column) -> Column:
        def add_leaf_value(acc: Column, tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (values[tree["features"][node]] > tree["thresholds"][node]).cast(
                        "int"
                    )
                )

            return acc + tree["leaves"][aggregate(levels, lit(0), descend) - num_splits]

        return aggregate(forest, lit(0.0), add_leaf_value)

    return bind(features, sum_leaf_values)


def _find_best_splits(
    features: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    l2: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and threshold with the highest gain for each node in a tree level."""
    shape = (num_nodes, features.shape[1], features.max() + 1)
    bin_indices = np.ravel_multi_index(
        (nodes[:, None], np.arange(shape[1]), features), shape
    ).ravel()
    cum_gradient, cum_hessian = (
        np.bincount(bin_indices, np.repeat(values, shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for values in (gradients, hessians)
    )
    left_score = cum_gradient**2 / (cum_hessian + l2)
    right_score = (cum_gradient[..., -1:] - cum_gradient) ** 2 / (
        cum_hessian[..., -1:] - cum_hessian + l2
    )
    return np.unravel_index(
        (left_score + right_score).reshape(num_nodes, -1).argmax(axis=1), shape[1:]
    )
