"""Encode a square sparse matrix tile as a k^2-tree (Brisaboa, Ladra and Navarro, SPIRE 2009), k = 2.

Each level stores four bits per non-empty quadrant, marking which of its children are non-empty.
No pointers are stored: a child's index is its rank, the number of set bits before its own.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

LEAF_SIDE = 8
EMPTY = -1


@dataclass(frozen=True)
class QuadTree:
    """A quadtree stored as one packed bitmap per level and dense leaf blocks of 32-bit values."""

    levels: list[bytes]
    leaves: bytes

    @classmethod
    def build(
        cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, depth: int
    ) -> QuadTree:
        """Build a tree from the nonzero cells of a tile with side length LEAF_SIDE * 2**depth."""
        levels = []
        node = np.zeros(len(values), np.int64)
        n_nodes = 1
        for level in range(depth):
            side = LEAF_SIDE << (depth - 1 - level)
            bit_index = 4 * node + 2 * (rows // side % 2) + columns // side % 2
            bits = np.bincount(bit_index, minlength=4 * n_nodes) > 0
            levels.append(np.packbits(bits).tobytes())
            node = bits.cumsum()[bit_index] - 1
            n_nodes = bits.sum()
        leaves = np.zeros((n_nodes, LEAF_SIDE, LEAF_SIDE), "<i4")
        leaves[node, rows % LEAF_SIDE, columns % LEAF_SIDE] = values
        return cls(levels, leaves.tobytes())

    @classmethod
    def of_zeros(cls, depth: int) -> QuadTree:
        """Build the tree for an all-zero tile."""
        return cls.build(*np.empty((3, 0), np.int64), depth)

    def children(self, level: int) -> np.ndarray:
        """Return the 2 x 2 child indices of each node at `level`, plus a final entry for EMPTY."""
        bits = np.append(
            np.unpackbits(np.frombuffer(self.levels[level], np.uint8)), [0] * 4
        )
        return np.where(bits, bits.cumsum() - 1, EMPTY).reshape(-1, 2, 2)

    def squares(self) -> np.ndarray:
        """Return the dense block of each leaf, plus a final all-zero block for EMPTY."""
        values = np.append(np.frombuffer(self.leaves, "<i4"), [0] * LEAF_SIDE**2)
        return values.reshape(-1, LEAF_SIDE, LEAF_SIDE)


class LeafPairs(NamedTuple):
    """Leaf pairs from two tiles that span the same columns, with row offsets in LEAF_SIDE units."""

    first: np.ndarray
    second: np.ndarray
    first_row: np.ndarray
    second_row: np.ndarray


def find_leaf_pairs(
    first: QuadTree, second: QuadTree, heights: tuple[int, int]
) -> LeafPairs:
    """Traverse two trees in lockstep, pairing quadrants that span the same columns.

    A pair is pruned at any level if both quadrants are all zero, or if either lies beyond the
    number of rows its tile uses, as given by `heights`.
    """
    pairs = np.zeros((4, 1), np.int64)
    child_offsets = np.arange(2)
    for level in range(len(first.levels)):
        side = LEAF_SIDE << (len(first.levels) - 1 - level)
        # Axes: (pair, row half in first, row half in second, column half).
        child_pairs = np.broadcast_arrays(
            first.children(level)[pairs[0]][:, :, None, :],
            second.children(level)[pairs[1]][:, None, :, :],
            (2 * pairs[2][:, None] + child_offsets)[:, :, None, None],
            (2 * pairs[3][:, None] + child_offsets)[:, None, :, None],
        )
        pairs = np.reshape(child_pairs, (4, -1))
        in_bounds = (pairs[2] * side < heights[0]) & (pairs[3] * side < heights[1])
        pairs = pairs[:, in_bounds & (pairs[:2] != EMPTY).any(axis=0)]
    return LeafPairs(*pairs)
