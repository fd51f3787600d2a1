"""Union-find over the edges within a single task."""

from __future__ import annotations

import numpy as np


def union_groups(parents: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge components along the edges and label each node with its component's smallest member."""
    parents = parents.copy()
    while ((src := parents[src]) != (dst := parents[dst])).any():
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
    return parents
