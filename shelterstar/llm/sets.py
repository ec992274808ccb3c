"""Disjoint sets over array positions, merged many pairs at a time."""

from __future__ import annotations

import numpy as np


def roots(parent: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The smallest member of each position's set."""
    root = parent[x]
    while True:
        above = parent[root]
        if np.array_equal(above, root):
            return root
        root = above


def unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of each pair; the smallest member stays the root."""
    while len(a):
        a, b = roots(parent, a), roots(parent, b)
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
