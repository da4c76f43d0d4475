"""Tests for the isolation forest implementation that runs within a single task."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from fleetlens.functions import isolation
from tests import plain_forest
from tests.builders import RAW_SCORE, TREE, fit_forest_with_samples


def test_average_path_length():
    lengths = isolation.average_path_length(np.array([1, 2, 3, 4, 256]))
    assert lengths == pytest.approx([0, 1, 1.207392, 1.851656, 10.244771], abs=1e-6)


def test_scores_match_hand_computed_values_and_threshold_ties_go_left():
    forest = isolation.from_arrow(pa.array([TREE]))
    scores = isolation.raw_scores(forest, 4, np.array(list(RAW_SCORE), float)[:, None])
    assert scores == pytest.approx(list(RAW_SCORE.values()), abs=1e-6)


few_values = st.sampled_from([0.0, 1.0, 1.0 + 2**-52, -3.5, 1e12])
matrices = arrays(
    float,
    array_shapes(min_dims=2, max_dims=2, max_side=24),
    elements=few_values | st.floats(-9, 9),
)


@settings(max_examples=150, deadline=None, database=None)
@given(matrices, st.integers(0, 1000))
def test_every_node_satisfies_tree_invariants(points, seed):
    forest, subsamples = fit_forest_with_samples(points, 3, seed, max_samples=16)
    max_depth = math.ceil(math.log2(max(subsamples.shape[1], 2)))

    def check_subtree(tree: dict, node: int, rows: np.ndarray, depth: int) -> int:
        assert tree["n_rows"][node] == len(rows) > 0
        if tree["feature"][node] == isolation.LEAF:
            assert depth == max_depth or (rows == rows[0]).all()
            return 1
        assert depth < max_depth
        left_mask = rows[:, tree["feature"][node]] <= tree["threshold"][node]
        n_left_nodes = check_subtree(
            tree, tree["left_child"][node], rows[left_mask], depth + 1
        )
        return (
            1
            + n_left_nodes
            + check_subtree(
                tree, tree["right_child"][node], rows[~left_mask], depth + 1
            )
        )

    trees = isolation.to_arrow(forest).to_pylist()
    for tree, indices in zip(trees, subsamples):
        assert len(set(indices)) == len(indices)
        assert check_subtree(tree, 0, points[indices], 0) == len(tree["feature"])

    n_features = points.shape[1]
    model = {
        "trees": trees,
        "sample_size": subsamples.shape[1],
        "means": [0] * n_features,
        "scales": [1] * n_features,
    }
    expected = [plain_forest.score_sample(model, row) for row in points]
    assert isolation.raw_scores(forest, subsamples.shape[1], points) == pytest.approx(
        expected, abs=1e-12
    )


def test_splits_are_sampled_uniformly_over_non_constant_features_and_their_ranges():
    # The trees under test exclude the last row, so columns 2 and 3 vary in the data but not at their roots.
    points = np.array([[0.0, 0, 0, 0, 0], [1, 10, 0, 0, 100], [0, 0, 7, 7, 0]])
    forest = isolation.fit_forest(
        points, np.array([[0, 1]] * 6000 + [[0, 2]]), np.random.default_rng(1)
    )
    roots = forest.starts[:6000]
    assert np.bincount(forest.feature[roots]) / 6000 == pytest.approx(
        [1 / 3, 1 / 3, 0, 0, 1 / 3], abs=0.025
    )
    fractions = forest.threshold[roots] / points[1, forest.feature[roots]]
    assert np.quantile(fractions, [0.1, 0.5, 0.9]) == pytest.approx(
        [0.1, 0.5, 0.9], abs=0.025
    )


def test_scores_match_recursive_reference_and_detect_outlier():
    rng = np.random.default_rng(3)
    points = np.column_stack(
        [rng.normal(size=900), rng.poisson(0.3, 900), np.zeros(900)]
    )
    points[17] = [8, 6, 0]
    scores = isolation.raw_scores(fit_forest_with_samples(points, 600)[0], 256, points)
    assert np.abs(scores - plain_forest.raw_scores(points, points, 600)).mean() < 0.006
    assert scores.argmin() == 17


def test_single_row_scores_match_batch_scores():
    points = np.random.default_rng(5).normal(size=(164, 4))
    forest, _ = fit_forest_with_samples(points, 100)
    batch_scores = isolation.raw_scores(forest, 164, points)
    assert [isolation.raw_scores(forest, 164, row[None])[0] for row in points] == list(
        batch_scores
    )


@pytest.mark.parametrize("n_rows", [1, 2, 7, 300])
def test_identical_rows_score_exactly_negative_one_half(n_rows):
    points = np.full((n_rows, 3), 0.1)
    forest, subsamples = fit_forest_with_samples(points, 9)
    assert set(isolation.raw_scores(forest, subsamples.shape[1], points)) == {-0.5}


def test_subsamples_of_long_series_use_a_prefix_and_overlap_like_independent_samples():
    subsamples = isolation.sample_row_indices(
        100_000, 100, 256, np.random.default_rng(0)
    )
    expected_distinct = 100_000 * (1 - (1 - 256 / 100_000) ** 100)
    assert (
        subsamples.max() + 1
        == len(np.unique(subsamples))
        == pytest.approx(expected_distinct, rel=0.01)
    )
    assert all(len(set(indices)) == 256 for indices in subsamples)
