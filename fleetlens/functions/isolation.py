"""Fit and traverse an isolation forest within a Spark task (Liu, Ting and Zhou, ICDM 2008).

Each level is vectorized across all trees, so a forest costs a few hundred NumPy calls
rather than one Python call per node. Spark handles assigning rows to forests.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fleetlens.functions.arrow import flatten_lists

LEAF = -1
NODE_FIELDS = ("feature", "threshold", "left_child", "right_child", "n_rows")

# Row-tree pairs traversed per block, sized to keep the working arrays in the CPU cache.
_TRAVERSAL_BLOCK_SIZE = 16_384
# Above this ratio of series length to sample size, few leaf assignments from fitting are reusable.
_SPARSE_SAMPLING_FACTOR = 8
_MAX_KEY = np.iinfo(np.int64).max


class Forest(NamedTuple):
    """Concatenated node arrays for all trees. Tree t spans nodes starts[t]:starts[t + 1]."""

    starts: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left_child: np.ndarray
    right_child: np.ndarray
    n_rows: np.ndarray


def from_arrow(trees: pa.StructArray) -> Forest:
    """Return a Forest view of trees stored in Arrow format."""
    fields = [trees.field(name) for name in NODE_FIELDS]
    starts = fields[0].offsets.to_numpy().astype(np.intp)
    return Forest(starts - starts[0], *(flatten_lists(field) for field in fields))


def to_arrow(forest: Forest) -> pa.StructArray:
    """Convert a forest to the model store layout: one struct of parallel node arrays per tree."""
    starts = pa.array(forest.starts, pa.int32())
    fields = [
        pa.ListArray.from_arrays(starts, getattr(forest, name)) for name in NODE_FIELDS
    ]
    return pa.StructArray.from_arrays(fields, NODE_FIELDS)


def average_path_length(n_rows: np.ndarray) -> np.ndarray:
    """Return the expected depth at which a tree isolates one of `n_rows` rows."""
    n = np.maximum(n_rows, 3.0)
    estimate = 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n
    return np.where(n_rows > 2, estimate, np.maximum(n_rows - 1.0, 0.0))


def depth_limit(sample_size: int) -> int:
    """Return the depth of a balanced tree on `sample_size` rows. Anomalies have shorter paths."""
    return (max(sample_size, 2) - 1).bit_length()


def sample_row_indices(
    n_rows: int, n_trees: int, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample each tree's row indices without replacement from a randomly ordered series.

    At most n_trees * sample_size rows are sampled. For longer series, indices are remapped to the
    leading rows, which preserves the distribution and avoids loading the remaining rows.
    """
    if n_rows == sample_size:
        return np.tile(np.arange(n_rows), (n_trees, 1))
    sample_indices = np.array(
        [
            rng.choice(n_rows, sample_size, replace=False, shuffle=False)
            for _ in range(n_trees)
        ]
    )
    if n_rows > sample_indices.size:
        return np.unique(sample_indices, return_inverse=True)[1].reshape(
            sample_indices.shape
        )
    return sample_indices


def _gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return `values[indices]` using NumPy's fastest `take` mode."""
    return values.take(indices, mode="wrap")


def _flip_negatives(bits: np.ndarray) -> np.ndarray:
    return bits ^ ((bits >> 63) & _MAX_KEY)


def _to_sortable_keys(values: np.ndarray) -> np.ndarray:
    """Encode doubles as order-preserving integers, for which min and max are much faster."""
    return _flip_negatives((values + 0.0).view(np.int64))


def fit_forest(
    points: np.ndarray, sample_indices: np.ndarray, rng: np.random.Generator
) -> Forest:
    """Fit one tree per row of `sample_indices`, which holds row indices into `points`."""
    return _fit_forest_with_leaves(points, sample_indices, rng)[0]


def _fit_forest_with_leaves(
    points: np.ndarray, sample_indices: np.ndarray, rng: np.random.Generator
) -> tuple[Forest, np.ndarray]:
    """Return the fitted forest and each sampled row's leaf, shaped like `sample_indices.T`.

    Nodes within a level are numbered from 1. Rows that have reached a leaf are assigned to sentinel
    node 0, which is cheaper than removing them from the arrays.
    """
    n_trees, sample_size = sample_indices.shape
    points = np.ascontiguousarray(points[: sample_indices.max() + 1], float)
    varying_features = np.flatnonzero((points != points[0]).any(axis=0))
    n_levels = depth_limit(sample_size) if len(varying_features) else 0

    row = sample_indices.T.ravel()
    node = np.tile(np.arange(1, n_trees + 1), sample_size)
    samples = _SampledRows(
        points, _to_sortable_keys(points).ravel(), row, row * points.shape[1]
    )
    tree = np.arange(n_trees)
    levels = []
    n_nodes = 0
    leaf = np.zeros_like(node)
    while len(tree):
        size = np.bincount(node)
        size[0] = 0
        if len(levels) < n_levels:
            feature, threshold, key = _choose_splits(
                samples, varying_features, node, size, rng
            )
        else:
            feature = np.full(len(size), LEAF)
            threshold = np.zeros(len(size))
        is_internal = feature != LEAF
        if not is_internal[1:].all():
            leaf += _gather(
                np.arange(n_nodes - 1, n_nodes + len(tree))
                * (~is_internal & (size > 0)),
                node,
            )
        left = (2 * is_internal.cumsum() - 1) * is_internal
        n_nodes += len(tree)
        levels.append(
            (tree, feature[1:], threshold[1:], left[1:] + (n_nodes - 1), size[1:])
        )
        tree = tree[is_internal[1:]].repeat(2)
        if len(tree):
            goes_right = key > _gather(
                np.where(is_internal, _to_sortable_keys(threshold), _MAX_KEY), node
            )
            node = _gather(left, node)
            node += goes_right
    forest, local_index = _group_nodes_by_tree(*map(np.concatenate, zip(*levels)))
    return (
        forest,
        _gather(local_index, leaf).reshape(sample_size, n_trees) + forest.starts[:-1],
    )


class _SampledRows(NamedTuple):
    """Sampled rows for all trees, with their indices into `points` and offsets into `keys`."""

    points: np.ndarray
    keys: np.ndarray
    row: np.ndarray
    start: np.ndarray


def _choose_splits(
    samples: _SampledRows,
    varying_features: np.ndarray,
    node: np.ndarray,
    size: np.ndarray,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a level's split features and thresholds, and each row's key for its split feature."""
    feature = _gather(
        varying_features, rng.integers(len(varying_features), size=len(size))
    )
    indices = _gather(feature, node)
    indices += samples.start
    key = _gather(samples.keys, indices)
    low, high = _key_ranges(key, node, len(size))

    # If the chosen feature is constant within a node, resample from its non-constant features.
    needs_retry = (low == high) & (size > 1)
    if needs_retry.any():
        retry_rows = _gather(needs_retry, node).nonzero()[0]
        retry_node = _gather(needs_retry.cumsum() - 1, _gather(node, retry_rows))
        retry_feature = _sample_varying_features(
            samples.points, _gather(samples.row, retry_rows), retry_node, rng
        )
        feature[needs_retry] = retry_feature
        key[retry_rows] = retry_key = _gather(
            samples.keys,
            _gather(samples.start, retry_rows) + _gather(retry_feature, retry_node),
        )
        low[needs_retry], high[needs_retry] = _key_ranges(
            retry_key, retry_node, len(retry_feature)
        )

    is_internal = (low < high) & (size > 1)
    low = np.where(is_internal, low, 0.0)
    high = np.where(is_internal, high, 0.0)
    threshold = low + rng.random(len(size)) * (high - low)
    return (
        np.where(is_internal, feature, LEAF),
        np.where(threshold < high, threshold, low),
        key,
    )


def _key_ranges(key: np.ndarray, group: np.ndarray, n_groups: int) -> np.ndarray:
    """Compute `group_ranges` on sortable keys and decode to doubles. Empty groups get NaN."""
    bounds = np.empty((2, n_groups), np.int64)
    bounds[0], bounds[1] = _MAX_KEY, ~_MAX_KEY
    np.minimum.at(bounds[0], group, key)
    np.maximum.at(bounds[1], group, key)
    return _flip_negatives(bounds).view(float)


def group_ranges(
    value: np.ndarray, group: np.ndarray, n_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum value of each group."""
    low = np.full(n_groups, np.inf)
    high = np.full(n_groups, -np.inf)
    np.minimum.at(low, group, value)
    np.maximum.at(high, group, value)
    return low, high


def _sample_varying_features(
    points: np.ndarray, row: np.ndarray, node: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """For each node, uniformly sample one feature that varies across its rows."""
    reference_row = np.zeros(node.max() + 1, np.intp)
    reference_row[node] = row
    diff_indices = np.flatnonzero(
        points.take(row, axis=0) != points.take(_gather(reference_row, node), axis=0)
    )
    diff_rows = diff_indices // points.shape[1]
    is_varying = np.zeros((len(reference_row), points.shape[1]), bool)
    is_varying.ravel()[
        diff_indices + (_gather(node, diff_rows) - diff_rows) * points.shape[1]
    ] = True
    return (is_varying + rng.random(is_varying.shape)).argmax(axis=1)


def _group_nodes_by_tree(
    tree: np.ndarray,
    feature: np.ndarray,
    threshold: np.ndarray,
    left: np.ndarray,
    size: np.ndarray,
) -> tuple[Forest, np.ndarray]:
    """Group level-ordered nodes by tree. Return the forest and each node's index in its tree."""
    n_nodes = np.bincount(tree)
    order = tree.astype(np.min_scalar_type(len(n_nodes))).argsort(kind="stable")
    starts = np.concatenate([[0], n_nodes.cumsum()])
    local_index = np.empty(len(tree), np.int32)
    local_index[order] = np.arange(len(tree)) - starts[:-1].repeat(n_nodes)
    feature, left = _gather(feature, order).astype(np.int32), _gather(
        local_index, _gather(left, order)
    )
    is_internal = feature != LEAF
    n_rows = _gather(size, order).astype(np.int32)
    children = ((left + (side - LEAF)) * is_internal + LEAF for side in (0, 1))
    return (
        Forest(starts, feature, _gather(threshold, order), *children, n_rows),
        local_index,
    )


def _depths_and_children(forest: Forest) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's depth and forest-wide child indices. Leaves point to themselves."""
    roots = forest.starts[:-1]
    is_internal = forest.feature != LEAF
    root = roots.repeat(forest.starts[1:] - roots)
    node_index = np.arange(len(is_internal))
    children = np.empty((len(is_internal), 2), np.intp)
    for side, child in enumerate([forest.left_child, forest.right_child]):
        children[:, side] = node_index + is_internal * (root + child - node_index)

    depth = np.zeros(len(is_internal), np.int32)
    frontier = roots
    current_depth = 0
    while len(frontier):
        depth[frontier] = current_depth
        frontier = children.take(
            frontier.compress(is_internal.take(frontier)), axis=0
        ).ravel()
        current_depth = current_depth + 1
    return depth, children


def node_depths(forest: Forest) -> np.ndarray:
    """Return the number of edges between each node and its root."""
    return _depths_and_children(forest)[0]


class _ForestTraverser:
    """Precomputed lookup arrays for vectorized root-to-leaf traversal of a forest."""

    def __init__(self, forest: Forest, sample_size: int) -> None:
        depth, children = _depths_and_children(forest)
        avg_path_lengths = average_path_length(
            np.arange(max(sample_size, forest.n_rows.max()) + 1)
        )
        self.path = (depth + avg_path_lengths.take(forest.n_rows)) / avg_path_lengths[
            sample_size
        ]
        self.children = children.ravel()
        self.n_levels = depth.max()
        self.feature = np.maximum(forest.feature, 0, dtype=np.intp)
        self.threshold, self.n_features = forest.threshold, self.feature.max() + 1

    def leaves(
        self, rows: np.ndarray, row_offsets: np.ndarray, node: np.ndarray
    ) -> np.ndarray:
        """Return the leaf reached from each `node` by the row at the matching flat offset."""
        flat_values = rows.ravel()
        for _ in range(self.n_levels):
            indices = _gather(self.feature, node)
            indices += row_offsets
            child_offset = node + node
            child_offset += _gather(flat_values, indices) > _gather(
                self.threshold, node
            )
            node = _gather(self.children, child_offset)
        return node

    def scores(self, leaves: np.ndarray) -> np.ndarray:
        """Return the raw score for each row of `leaves`, which holds one leaf per tree."""
        return -np.exp2(-_gather(self.path, leaves).mean(axis=1))


def raw_scores(forest: Forest, sample_size: int, points: np.ndarray) -> np.ndarray:
    """Score rows in [-1, 0); lower is more anomalous. Equal rows get bitwise-identical scores."""
    if sample_size == 1:
        return np.full(len(points), -0.5)
    roots = forest.starts[:-1]
    traverser = _ForestTraverser(forest, sample_size)
    if len(points) and traverser.n_levels and traverser.n_features > points.shape[1]:
        raise IndexError("the forest splits on a feature that the rows lack")
    rows_per_block = max(1, min(len(points), _TRAVERSAL_BLOCK_SIZE // len(roots)))
    start_nodes = np.tile(roots, rows_per_block)
    row_offsets = (np.arange(rows_per_block) * points.shape[1]).repeat(len(roots))
    scores = np.empty(len(points))
    for start in range(0, len(points), rows_per_block):
        rows = points[start : start + rows_per_block]
        n_pairs = len(rows) * len(roots)
        leaves = traverser.leaves(rows, row_offsets[:n_pairs], start_nodes[:n_pairs])
        scores[start : start + rows_per_block] = traverser.scores(
            leaves.reshape(len(rows), -1)
        )
    return scores


def fit_and_score(
    points: np.ndarray, sample_indices: np.ndarray, rng: np.random.Generator
) -> tuple[Forest, np.ndarray]:
    """Combine `fit_forest` and `raw_scores`, reusing sampled rows' leaves where worthwhile."""
    (n_trees, sample_size), points = sample_indices.shape, np.ascontiguousarray(points)
    forest, sample_leaves = _fit_forest_with_leaves(points, sample_indices, rng)
    if sample_size == 1 or len(points) > _SPARSE_SAMPLING_FACTOR * sample_size:
        return forest, raw_scores(forest, sample_size, points)
    leaves = np.full(len(points) * n_trees, -1)
    traverser = _ForestTraverser(forest, sample_size)
    leaves[sample_indices.T * n_trees + np.arange(n_trees)] = sample_leaves
    unassigned_pairs = np.flatnonzero(leaves < 0)
    for start in range(0, len(unassigned_pairs), _TRAVERSAL_BLOCK_SIZE):
        pairs = unassigned_pairs[start : start + _TRAVERSAL_BLOCK_SIZE]
        row = pairs // n_trees
        roots = _gather(forest.starts, pairs - row * n_trees)
        leaves[pairs] = traverser.leaves(points, row * points.shape[1], roots)
    return forest, traverser.scores(leaves.reshape(-1, n_trees))
