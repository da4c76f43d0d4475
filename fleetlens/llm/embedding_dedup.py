"""Exact near-duplicate vector search, using int8 quantisation to prune most comparisons.

Each label's distinct vectors are hash-partitioned into blocks, and each pair of blocks is a tile.
A first pass multiplies each tile's int8 codes. A unit vector equals its scaled code plus an error
of known norm, so by Cauchy-Schwarz a dot product is off by at most e1 + e2 + e1 * e2. Only vectors
in candidate pairs, which may still reach the threshold, are fetched at full precision.

A tile emits a link count and one spanning edge per vector, never the full list of pairs. Tasks
stay bounded and balanced for any label size, but the number of dot products grows quadratically.
A block is shuffled once per tile it belongs to, so large labels use the largest blocks that fit
in a task and multiply them in smaller row panels.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    size,
    xxhash64,
)

from fleetlens.functions.arrow import to_matrix
from fleetlens.functions.graphs import connected_component_labels
from fleetlens.llm.rows import deduplicate_by_id
from fleetlens.scale.components import connected_components
from fleetlens.scale.hot_keys import HotKeys, stage_counts
from fleetlens.scale.joins import lookup_join, sharded_join
from fleetlens.scale.limits import repartition_across_cores
from fleetlens.scale.scratch import stage, stage_with_cleanup
from fleetlens.scale.side_table import SideTable

Pairs = tuple[np.ndarray, np.ndarray]

_VECTOR_COLUMNS = ("label", "embedding")
_TILE_KEYS = ("family", "low", "high")
_IS_COMPARABLE_SQL = """
    vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""

# Well above the float32 rounding error in computing a bound.
_ROUNDING_TOLERANCE = 1e-5
_CELLS_PER_BATCH = 2**16
_PANEL_ROWS = 1024
# Once there are a few blocks for parallelism, grow them to this many vector elements each.
_FEW_BLOCKS, _BLOCK_CELLS = 8, 2**21


class QuantisedVectors(NamedTuple):
    """Unit vectors approximated as `scales` times int8 `codes`, with error norms in `errors`."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantisedVectors:
        """Normalise non-zero vectors to unit length and quantise them."""
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        scales = np.abs(unit_vectors).max(axis=1, keepdims=True) / 127
        codes = np.rint(unit_vectors / scales)
        errors = np.linalg.norm(unit_vectors - scales * codes, axis=1)
        return cls(
            codes.astype(np.int8), scales[:, 0].astype("f4"), errors.astype("f4")
        )

    def take(self, rows: slice | np.ndarray) -> QuantisedVectors:
        """Return the vectors selected by `rows`."""
        return QuantisedVectors(*(array[rows] for array in self))

    def upper_bounds(self, other: QuantisedVectors) -> np.ndarray:
        """Return an upper bound on the cosine similarity of each pair of vectors."""
        return self._bounds(self._products(other), other.errors)

    def possible_pairs(self, other: QuantisedVectors, threshold: float) -> Pairs:
        """Return the candidate pairs whose upper bound reaches the threshold.

        Most vectors are pruned early using their maximum dot product and the maximum error.
        """
        max_products = self._products(other).max(axis=1, keepdims=True)
        candidate_rows = np.flatnonzero(
            self._bounds(max_products, other.errors.max()) >= threshold
        )
        a, b = np.nonzero(self.take(candidate_rows).upper_bounds(other) >= threshold)
        return candidate_rows[a], b

    def _products(self, other: QuantisedVectors) -> np.ndarray:
        """Return the dot products of these codes with the scaled codes of `other`."""
        # Float matmul is much faster than integer matmul, and exact while sums fit the mantissa.
        exact_dtype = np.float32 if self.codes.shape[1] * 127**2 < 2**24 else np.float64
        products = self.codes.astype(exact_dtype) @ other.codes.astype(exact_dtype).T
        products *= other.scales
        return products

    def _bounds(self, products: np.ndarray, other_errors: np.ndarray) -> np.ndarray:
        error_bound = (
            self.errors[:, None] * (1 + other_errors)
            + other_errors
            + _ROUNDING_TOLERANCE
        )
        return products * self.scales[:, None] + error_bound


def find_near_duplicate_vectors(
    vectors_df: DataFrame, threshold: float = 0.98, block_rows: int = 1024
) -> DataFrame:
    """Link same-label vectors (vec_id, embedding, label) with cosine similarity >= `threshold`.

    Returns each `vec_id` with its `n_links`, the minimum id in its connected component as
    `component_id`, and a `kept` flag that is true for that id. `block_rows` sets the block size
    for small labels, and affects performance but not the result.

    A vector has no links if it or its label is null, if it is empty or all zeros, or if it contains
    a null or non-finite value. Vectors of different dimensions never link; identical ones always do.
    For duplicate ids, the greatest embedding is used. Rows with a null id are kept, with a null
    component. Other columns are ignored. Empty input gives empty output.
    """
    deduplicated_df = deduplicate_by_id(
        vectors_df.select("vec_id", "embedding", "label"), "vec_id", "embedding"
    )
    return stage_with_cleanup(
        deduplicated_df.sparkSession,
        lambda: _find_components(deduplicated_df, threshold, block_rows),
    )


def _find_components(rows: DataFrame, threshold: float, block_rows: int) -> DataFrame:
    comparable_df = rows.filter(_IS_COMPARABLE_SQL)
    copy_counts_df = comparable_df.groupBy(*_VECTOR_COLUMNS).agg(
        F.min("vec_id").alias("node"), count("*").alias("copies")
    )
    distinct_df, hot_keys = stage_counts(copy_counts_df, _VECTOR_COLUMNS, "copies")
    blocked_df = stage(_assign_blocks(distinct_df, block_rows))
    candidates_df = _find_candidates(blocked_df, threshold).join(
        blocked_df.drop("family", "label"), "node"
    )
    edges_df = stage(
        repartition_across_cores(candidates_df, *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(
            lambda tile: _link_tile(tile, threshold), "a long, b long, n_links long"
        )
    )
    link_counts_df = edges_df.groupBy(col("a").alias("node")).agg(
        F.sum("n_links").alias("n_links")
    )
    groups_df = stage(
        distinct_df.withColumn("embedding", expr("if(copies > 1, embedding, NULL)"))
        .join(link_counts_df, "node", "left")
        .join(connected_components(edges_df), "node", "left")
        .selectExpr(
            *_VECTOR_COLUMNS,
            "node",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
            "coalesce(root, node) AS component_id",
        )
    )
    members_df = _expand_to_members(comparable_df, groups_df, hot_keys)
    invalid_df = rows.filter(f"NOT coalesce({_IS_COMPARABLE_SQL}, false)").selectExpr(
        "vec_id", "0L", "vec_id"
    )
    return members_df.union(invalid_df).withColumn(
        "kept", expr("vec_id <=> component_id")
    )


def _expand_to_members(
    vectors_df: DataFrame, groups_df: DataFrame, hot_keys: HotKeys | None
) -> DataFrame:
    """Map each `vec_id` to its exact-duplicate group's result. Singleton groups have no embedding."""
    result_columns = ("n_links", "component_id")
    duplicate_groups = SideTable.measure(groups_df.filter("embedding IS NOT NULL"))
    if duplicate_groups.is_small:
        duplicates_df = vectors_df.join(
            duplicate_groups.hinted(), list(_VECTOR_COLUMNS)
        )
    else:
        duplicates_df = sharded_join(
            vectors_df, duplicate_groups.rows, _VECTOR_COLUMNS, hot_keys, "vec_id"
        )
    singletons_df = groups_df.filter("embedding IS NULL").select(
        "node", *result_columns
    )
    return duplicates_df.select("vec_id", *result_columns).union(singletons_df)


def _assign_blocks(distinct_df: DataFrame, block_rows: int) -> DataFrame:
    """Add a `family` id per label and dimension, its `n_blocks`, and each vector's `block`."""
    with_length_df = distinct_df.withColumn("length", size("embedding"))
    n_small_blocks = least(ceil(count("*") / block_rows), lit(_FEW_BLOCKS))
    n_full_blocks = ceil(F.sum("length") / _BLOCK_CELLS)
    families_df = with_length_df.groupBy("label", "length").agg(
        F.min("node").cast("long").alias("family"),
        greatest(n_small_blocks, n_full_blocks).alias("n_blocks"),
    )
    with_family_df = lookup_join(
        with_length_df, SideTable.measure(families_df), ["label", "length"], "node"
    )
    return with_family_df.withColumns(
        {"node": col("node").cast("long"), "block": pmod(xxhash64("node"), "n_blocks")}
    )


def _find_candidates(blocked_df: DataFrame, threshold: float) -> DataFrame:
    """Return every `node` that passes the int8 prefilter, for each tile."""
    packed_df = blocked_df.groupBy("family", "block", "n_blocks").applyInArrow(
        _pack_block,
        "family long, block long, n_blocks long, "
        "nodes binary, codes binary, scales binary, errors binary",
    )
    tiled_df = packed_df.withColumn(
        "other", expr("explode(sequence(0L, n_blocks - 1))")
    ).withColumns({"low": least("block", "other"), "high": greatest("block", "other")})
    candidates_df = (
        repartition_across_cores(tiled_df, *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(
            lambda tile: _screen_tile(tile, threshold),
            "family long, low long, high long, nodes array<long>",
        )
    )
    return candidates_df.select(*_TILE_KEYS, explode("nodes").alias("node"))


def _pack_block(block: pa.Table) -> pa.Table:
    arrays = {
        "nodes": block["node"].to_numpy(),
        **QuantisedVectors.of(_scaled_embeddings(block))._asdict(),
    }
    (key,) = block.select(["family", "block", "n_blocks"]).slice(0, 1).to_pylist()
    return pa.Table.from_pylist(
        [key | {name: array.tobytes() for name, array in arrays.items()}]
    )


def _unpack_block(block: dict) -> tuple[np.ndarray, QuantisedVectors]:
    nodes = np.frombuffer(block["nodes"], np.int64)
    codes = np.frombuffer(block["codes"], np.int8).reshape(len(nodes), -1)
    scales, errors = (
        np.frombuffer(block[name], np.float32) for name in ("scales", "errors")
    )
    return nodes, QuantisedVectors(codes, scales, errors)


def _screen_tile(tile: pa.Table, threshold: float) -> pa.Table:
    blocks = tile.to_pylist()
    nodes, quantised_blocks = zip(*map(_unpack_block, blocks))
    candidate_masks = [np.zeros(len(block_nodes), bool) for block_nodes in nodes]
    for a, b in _iter_candidate_pairs(quantised_blocks, threshold):
        candidate_masks[0][a] = candidate_masks[-1][b] = True
    candidates = np.concatenate(nodes)[np.concatenate(candidate_masks)]
    return pa.table(
        {**{name: [blocks[0][name]] for name in _TILE_KEYS}, "nodes": [candidates]}
    )


def _iter_candidate_pairs(
    blocks: Sequence[QuantisedVectors], threshold: float
) -> Iterator[Pairs]:
    """Yield candidate pairs across two blocks, or within a single block, one panel at a time."""
    left = blocks[0]
    right = blocks[-1]
    is_self_join = len(blocks) == 1
    for i in range(0, len(left.codes), _PANEL_ROWS):
        panel = left.take(slice(i, i + _PANEL_ROWS))
        for j in range(i if is_self_join else 0, len(right.codes), _PANEL_ROWS):
            a, b = panel.possible_pairs(
                right.take(slice(j, j + _PANEL_ROWS)), threshold
            )
            if is_self_join and i == j:
                a, b = a[a < b], b[a < b]
            if len(a):
                yield a + i, b + j


def _link_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked node `a`, with its tile-local `n_links` and minimum reachable node `b`."""
    tile = tile.sort_by("node")
    nodes, copy_counts, block_ids = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    vectors = _scaled_embeddings(tile)
    norms = np.linalg.norm(vectors, axis=1)
    indices_per_block = [
        np.flatnonzero(block_ids == block_id) for block_id in np.unique(block_ids)
    ]
    n_links = np.zeros(len(nodes), np.int64)
    root = np.arange(len(nodes))
    for a, b in _iter_candidate_pairs(
        [QuantisedVectors.of(vectors[indices]) for indices in indices_per_block],
        threshold,
    ):
        a = indices_per_block[0][a]
        b = indices_per_block[-1][b]
        is_link = _dot_products(vectors, a, b) / (norms[a] * norms[b]) >= threshold
        a, b = a[is_link], b[is_link]
        np.add.at(n_links, a, copy_counts[b])
        np.add.at(n_links, b, copy_counts[a])
        if (root[a] != root[b]).any():
            root = connected_component_labels(len(nodes), root[a], root[b])[root]
    return pa.table({"a": nodes, "b": nodes[root], "n_links": n_links}).filter(
        n_links > 0
    )


def _dot_products(vectors: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    products = np.empty(len(a))
    batch_size = max(_CELLS_PER_BATCH // vectors.shape[1], 1)
    for start in range(0, len(a), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum("ij,ij->i", vectors[a[batch]], vectors[b[batch]])
    return products


def _scaled_embeddings(rows: pa.Table) -> np.ndarray:
    """Return float64 embeddings, each scaled by a power of two to avoid overflow when squared."""
    vectors = to_matrix(rows["embedding"]).astype(np.float64)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)
