"""Cluster 64-bit fingerprints by Hamming distance using a binary trie self-join."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from cartlight.functions.groups import union_groups
from cartlight.llm.grams import run_start_mask

# Node pairs are traversed depth-first in batches of at most this size to bound memory usage.
FRONTIER_PAIRS = 1 << 15


@dataclass(frozen=True)
class Trie:
    """Path-compressed binary tries over runs of sorted, distinct ``leaves``.

    Node n covers the leaves from ``first[n]`` to ``last[n]``, which share all but their lowest
    ``open_bits[n]`` bits. Its children are ``left[n]`` and ``left[n] + 1``. Leaf nodes have
    ``open_bits == 0``. Root nodes are stored first.
    """

    leaves: np.ndarray
    first: np.ndarray
    last: np.ndarray
    open_bits: np.ndarray
    left: np.ndarray

    @classmethod
    def over(cls, leaves: np.ndarray, root_starts: np.ndarray) -> Trie:
        """Build one trie per run of ``leaves``, constructing all tries level by level."""
        # Encode each gap between adjacent leaves as (highest differing bit, index).
        heights = _bit_lengths(leaves ^ np.roll(leaves, -1)).astype(np.int64)
        gaps = heights << 32 | np.arange(len(leaves))
        first = root_starts
        last = np.append(root_starts[1:], len(leaves)) - 1
        levels, n_nodes = [], 0
        while len(first):
            n_nodes += len(first)
            is_internal = first < last
            max_gaps = np.maximum.reduceat(
                gaps, np.column_stack([first, last]).ravel()
            )[::2]
            open_bits = np.where(is_internal, max_gaps >> 32, 0).astype(np.uint8)
            levels.append(
                (first, last, open_bits, n_nodes + 2 * (np.cumsum(is_internal) - 1))
            )
            split = max_gaps[is_internal] & 0xFFFFFFFF
            first = np.column_stack([first[is_internal], split + 1]).ravel()
            last = np.column_stack([split, last[is_internal]]).ravel()
        return cls(leaves, *map(np.concatenate, zip(*levels, strict=True)))

    def sibling_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each internal node's children. Any two leaves of a trie diverge at one pair."""
        left = self.left[self.open_bits > 0]
        return left, left + 1

    def group_leaves(
        self, nodes_a: np.ndarray, nodes_b: np.ndarray, max_distance: int
    ) -> np.ndarray:
        """Cluster leaves under the given node pairs that differ in at most ``max_distance`` bits.

        Returns, for each leaf, the index of the first leaf in its group. Both nodes of a pair are
        traversed together, and the pair is pruned once the Hamming distance between their prefixes
        exceeds ``max_distance``. Pairs whose leaves already belong to a single group are also
        pruned, which avoids quadratic cost on dense clusters of near-duplicates.
        """
        groups = run_ids = np.arange(len(self.leaves))
        prefixes = self.leaves[self.first]
        frontier = [(nodes_a, nodes_b)]
        while frontier:
            nodes_a, nodes_b = frontier.pop()
            if len(nodes_a) > FRONTIER_PAIRS:
                frontier += zip(
                    np.array_split(nodes_a, 2), np.array_split(nodes_b, 2), strict=True
                )
                continue
            suffix_bits = np.maximum(self.open_bits[nodes_a], self.open_bits[nodes_b])
            distances = np.bitwise_count(
                (prefixes[nodes_a] ^ prefixes[nodes_b]) >> suffix_bits
            )
            nodes_a = nodes_a[distances <= max_distance]
            nodes_b = nodes_b[distances <= max_distance]

            needs_visit = groups[self.first[nodes_a]] != groups[self.first[nodes_b]]
            if not needs_visit.all():
                for nodes in (nodes_a, nodes_b):
                    needs_visit |= (
                        run_ids[self.first[nodes]] != run_ids[self.last[nodes]]
                    )
                nodes_a = nodes_a[needs_visit]
                nodes_b = nodes_b[needs_visit]

            swap = self.open_bits[nodes_a] < self.open_bits[nodes_b]
            higher = np.where(swap, nodes_b, nodes_a)
            lower = np.where(swap, nodes_a, nodes_b)
            is_match = self.open_bits[higher] == 0
            if is_match.any():
                groups = union_groups(
                    groups, self.first[higher[is_match]], self.first[lower[is_match]]
                )
                run_ids = np.cumsum(run_start_mask(groups))
            if not is_match.all():
                child = self.left[higher[~is_match]]
                lower = lower[~is_match]
                frontier.append((np.append(child, child + 1), np.tile(lower, 2)))
        return groups


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | values >> shift
    return np.bitwise_count(values)
