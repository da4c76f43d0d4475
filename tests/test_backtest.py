"""Tests for backtesting historical training runs."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest

from fleetlens.functions import isolation
from tests.builders import at, documents, fit_forest_with_samples
from tests.support import rows

SCHEDULE = [date(2025, 3, 2), date(2025, 3, 5), date(2025, 3, 9), date(2025, 3, 12)]


@pytest.mark.parametrize("n_train", [1, 2, 16, 40, 200])
def test_fit_and_score_matches_scoring_by_tree_traversal(n_train):
    points = np.random.default_rng(1).normal(size=(n_train + 5, 3)).round()
    forest, sample_indices = fit_forest_with_samples(
        points[:n_train], 7, max_samples=16
    )
    rng = np.random.default_rng(0)
    isolation.sample_row_indices(n_train, *sample_indices.shape, rng)
    refitted_forest, scores = isolation.fit_and_score(points, sample_indices, rng)
    assert all(map(np.array_equal, refitted_forest, forest))
    assert list(scores) == list(
        isolation.raw_scores(forest, sample_indices.shape[1], points)
    )
