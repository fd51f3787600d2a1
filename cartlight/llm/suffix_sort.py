"""Depth-limited suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

from __future__ import annotations

import numpy as np

from cartlight.llm.batches import iter_slices
from cartlight.llm.grams import WORD_BYTES, run_start_mask, uint64_prefixes

# Adjacent buckets are refined in batches of roughly this many suffixes.
SLAB_SUFFIXES = 1 << 13


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of ``data``, sorted by at least the first ``depth`` bytes.

    Suffixes are initially bucketed by their first eight bytes. A suffix's pointer identifies its
    bucket by position in the array, so pointer order matches suffix order. A bucket whose suffixes
    share an ``offset``-byte prefix is sorted by the pointers of the suffixes ``offset`` bytes
    ahead and split where those differ, then its sub-buckets are refined in turn. Pointers are
    updated immediately, so later buckets reuse the depth already sorted and need few iterations.
    """
    size, prefixes = len(data), uint64_prefixes(data)
    suffixes = np.argsort(prefixes)
    is_start = run_start_mask(prefixes[suffixes])
    # The extra entry is a sentinel for all positions past the end of the data.
    pointers = np.zeros(size + 1, np.int32)
    depths = np.full(size + 1, WORD_BYTES, np.int32)
    pointers[suffixes], depths[size] = (
        _bucket_pointers(np.arange(size), is_start),
        depth,
    )

    tied = np.flatnonzero(~_singleton_mask(is_start))
    bucket_bounds = np.append(np.flatnonzero(is_start[tied]), len(tied))
    for start, end in iter_slices(bucket_bounds, SLAB_SUFFIXES):
        indices = tied[bucket_bounds[start] : bucket_bounds[end]]
        while len(indices):
            members = suffixes[indices]
            lookahead = np.minimum(members + depths[members], size)
            keys = pointers[members].astype(np.int64) << 32 | pointers[lookahead]
            order = np.argsort(keys)
            members = members[order]
            is_start = run_start_mask(keys[order])
            new_depths = np.minimum(depths[members] + depths[lookahead[order]], depth)
            suffixes[indices], depths[members] = members, new_depths
            pointers[members] = _bucket_pointers(indices, is_start)
            indices = indices[~_singleton_mask(is_start) & (new_depths < depth)]
    return suffixes


def equal_to_next(data: np.ndarray, suffixes: np.ndarray, length: int) -> np.ndarray:
    """Return the indices of ``suffixes`` that share their first ``length`` bytes with the next."""
    prefixes = uint64_prefixes(data)
    matches = np.arange(len(suffixes) - 1)
    for offset in range(0, length, WORD_BYTES):
        diff_bits = (
            prefixes[suffixes[matches] + offset]
            ^ prefixes[suffixes[matches + 1] + offset]
        )
        matches = matches[diff_bits >> (8 * max(offset + WORD_BYTES - length, 0)) == 0]
    return matches


def _bucket_pointers(indices: np.ndarray, is_start: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.where(is_start, indices, 0)) + 1


def _singleton_mask(is_start: np.ndarray) -> np.ndarray:
    return is_start & np.append(is_start[1:], True)
