"""Connected components of the few links that one task has found."""

from __future__ import annotations

import numpy as np


def connected_component_labels(
    n_nodes: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """For each of the nodes 0 to n_nodes - 1, the least one that the links (a, b) lead to.

    A task that reports this instead of its links connects the same nodes with one row for each.
    """
    root = np.arange(n_nodes)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
        apart = a != b
        a, b = a[apart], b[apart]
    return root
