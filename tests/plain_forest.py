"""Recursive isolation forest following the paper, used as a reference implementation in tests."""

from __future__ import annotations

import math

import numpy as np


def expected_depth(n: int) -> float:
    return (
        n - 1
        if n <= 2
        else 2 * (math.log(n - 1) + 0.5772156649015329) - 2 * (n - 1) / n
    )


def raw_scores(x_train, x_test, n_trees: int = 100, seed: int = 0) -> np.ndarray:
    """Fit a forest on `x_train` and score `x_test`. The trees are invariant to feature scaling."""
    x_train, x_test, rng = (
        np.asarray(x_train),
        np.asarray(x_test),
        np.random.default_rng(seed),
    )
    sample_size = min(256, len(x_train))
    if sample_size == 1:
        return np.full(len(x_test), -0.5)
    max_depth = math.ceil(math.log2(sample_size))
    total_path_lengths = np.zeros(len(x_test))

    def accumulate_path_lengths(
        rows: np.ndarray, test_indices: np.ndarray, depth: int
    ) -> None:
        if len(test_indices) == 0:
            return
        low, high = rows.min(axis=0), rows.max(axis=0)
        splittable_features = np.flatnonzero(low < high)
        if depth == max_depth or len(splittable_features) == 0:
            total_path_lengths[test_indices] += depth + expected_depth(len(rows))
            return
        feature = splittable_features[rng.integers(len(splittable_features))]
        threshold = rng.uniform(low[feature], high[feature])
        train_left = rows[:, feature] <= threshold
        test_left = x_test[test_indices, feature] <= threshold
        accumulate_path_lengths(rows[train_left], test_indices[test_left], depth + 1)
        accumulate_path_lengths(rows[~train_left], test_indices[~test_left], depth + 1)

    for _ in range(n_trees):
        accumulate_path_lengths(
            x_train[rng.permutation(len(x_train))[:sample_size]],
            np.arange(len(x_test)),
            0,
        )
    return -(2 ** (-total_path_lengths / n_trees / expected_depth(sample_size)))


def score_sample(model: dict, values: list[float]) -> float:
    """Compute one sample's raw score by traversing each tree of a stored model."""
    if model["sample_size"] == 1:
        return -0.5
    z = [
        (v - mean) / scale
        for v, mean, scale in zip(values, model["means"], model["scales"])
    ]
    total_path_length = 0.0
    for tree in model["trees"]:
        node = 0
        while tree["feature"][node] >= 0:
            goes_left = z[tree["feature"][node]] <= tree["threshold"][node]
            node = tree["left_child" if goes_left else "right_child"][node]
            total_path_length += 1
        total_path_length += expected_depth(tree["n_rows"][node])
    return -(
        2
        ** (
            -total_path_length
            / len(model["trees"])
            / expected_depth(model["sample_size"])
        )
    )
