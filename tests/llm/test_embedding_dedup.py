"""Test embedding deduplication against a brute-force pairwise comparison in double precision."""

from __future__ import annotations

import math
from unittest import mock

import numpy as np
import pytest

from fleetlens.llm import embedding_dedup
from fleetlens.llm.embedding_dedup import QuantisedVectors, find_near_duplicate_vectors
from tests.builders import make_df
from tests.llm.corpus import reference_component_ids, with_extra_columns
from tests.support import rows, small_limits


def make_embeddings_df(spark, data):
    records = [dict(zip(("vec_id", "embedding", "label"), row)) for row in data]
    return make_df(spark, records, "vec_id long, embedding array<double>, label int")


def cosine_similarity_matrix(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


@pytest.mark.parametrize("length", [1, 3, 64, 2000])
def test_int8_upper_bound_is_valid_and_tight(length):
    rng = np.random.default_rng(length)
    gaussian = rng.normal(size=(150, length))
    heavy_tailed = rng.standard_cauchy((150, length))
    vectors = np.vstack(
        [gaussian, heavy_tailed, heavy_tailed + gaussian / 100, np.ones((1, length))]
    )
    slack = QuantisedVectors.of(vectors).upper_bounds(
        QuantisedVectors.of(vectors)
    ) - cosine_similarity_matrix(vectors)
    assert slack.min() >= 0 and slack[:150, :150].max() < 0.03


@pytest.mark.parametrize("block_rows", [16, 1024])
def test_near_duplicates_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(0)
    near_threshold = rng.normal(size=(12, 32)).repeat(15, 0) + rng.normal(
        0, 0.14, (180, 32)
    )
    angles = rng.permutation(25) * 0.19
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 30)))
    vectors = np.vstack([near_threshold, near_threshold[:2].repeat(30, 0), chain])
    labels = np.append(rng.integers(2, size=240), np.zeros(25, int))
    adjacency = (
        (cosine_similarity_matrix(vectors) >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(265, dtype=bool)
    )
    component_ids = reference_component_ids(range(265), np.argwhere(adjacency).tolist())

    embeddings_df = make_embeddings_df(
        spark, zip(range(265), vectors.tolist(), labels.tolist())
    )
    assert rows(find_near_duplicate_vectors(embeddings_df, block_rows=block_rows)) == [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(265)
    ]


def test_near_duplicates_are_exact_across_block_panels_and_duplicate_shards(spark):
    rng = np.random.default_rng(1)
    near_duplicates = rng.normal(size=(6, 16)).repeat(40, 0) + rng.normal(
        0, 0.13, (240, 16)
    )
    vectors = rng.permutation(
        np.vstack([near_duplicates, near_duplicates[:1].repeat(120, 0)])
    )
    adjacency = (cosine_similarity_matrix(vectors) >= 0.98) & ~np.eye(360, dtype=bool)
    component_ids = reference_component_ids(range(360), np.argwhere(adjacency).tolist())

    embeddings_df = make_embeddings_df(
        spark, [(n, vector, 1) for n, vector in enumerate(vectors.tolist())]
    )
    small_blocks_patch = mock.patch.multiple(
        embedding_dedup, _PANEL_ROWS=7, _BLOCK_CELLS=80 * 16
    )
    with small_blocks_patch, small_limits(spark, task_rows=20):
        actual = rows(find_near_duplicate_vectors(embeddings_df))
    assert actual == [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(360)
    ]


def test_handles_edge_case_vectors_and_extra_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    data = [
        *((n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)),
        *((n, [1.0, 0.0], None) for n in (20, 21)),
        (22, [1.0, 0.0, 0.0], 1),
        (None, [1.0, 0.0], 1),
        *[(30, [1e300, 0.0], 1)] * 2,
        (31, [1e-300, -0.0], 1),
        (31, [-5.0, 0.0], 1),
    ]
    embeddings_df = with_extra_columns(
        make_embeddings_df(spark, data), "node", "kept", "copies"
    )
    assert rows(find_near_duplicate_vectors(embeddings_df)) == [
        (None, 0, None, True),
        *((n, 0, n, True) for n in [*range(12), 20, 21, 22]),
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]
    assert rows(find_near_duplicate_vectors(embeddings_df.limit(0))) == []
