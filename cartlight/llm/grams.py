"""Byte n-gram hashing and sliding-window minima."""

from __future__ import annotations

import numpy as np

WORD_BYTES = 8

# The odd multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function. Each high output bit depends on all input bits."""
    mixed = values * _MIX_MULTIPLIER_1
    mixed ^= mixed >> 32
    mixed *= _MIX_MULTIPLIER_2
    return mixed


def uint64_prefixes(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each offset, zero-padded at the end, as an order-preserving uint64."""
    padded = np.concatenate([data, np.zeros(WORD_BYTES, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def hash_ngrams(data: np.ndarray, length: int) -> np.ndarray:
    """Hash each n-gram of ``length`` bytes to 64 bits by combining the hashes of its halves."""
    count = max(len(data) - length + 1, 0)
    if length <= WORD_BYTES:
        return mix64(uint64_prefixes(data)[:count] >> (8 * (WORD_BYTES - length)))
    half_hashes = hash_ngrams(data, (length + 1) // 2)
    return mix64(
        half_hashes[:count] * _GOLDEN_GAMMA + half_hashes[length // 2 :][:count]
    )


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start
