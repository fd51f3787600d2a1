"""Top-k items per user within one block of the catalogue, for use inside tasks.

Pairs are first scored in single precision, which is twice as fast. Items that could be in a user's
top k, given a worst-case bound on the rounding error, are then rescored in double precision. The
network scorer also prunes pairs whose logit is provably too low. The results are therefore
identical to scoring every pair in double precision.
"""

from __future__ import annotations

import math
from functools import cached_property

import numpy as np

from cartlight.functions.logit_bound import LogitBound
from cartlight.functions.network import Network, activate, forward

_UNIT_ROUNDOFF = 2.0**-24
_MIN_MAGNITUDE = np.float32(1e-20)
_MAX_ACTIVATION_SLOPE = 1.13

_LANES = 16
_NUMBERS_PER_TILE = 90_000
_PAIRS_PER_RESCORING = 1 << 15

# Pruning requires scoring one extra user per group, which does not pay off for just a few users.
_USERS_PER_GROUP, _FEWEST_USERS = 128, 12
# Computing the bounds is cubic in the number of units; the scoring cost must outweigh it.
_WORK_PER_CUBED_UNIT = 200
# Number of items scored in addition to k to establish the top-k score threshold.
_EXTRA_CANDIDATES = 54
# If more than this fraction of pairs survives pruning, scoring all of them is faster.
_MAX_CANDIDATE_FRACTION = 0.8

ExcludedPairs = tuple[np.ndarray, np.ndarray] | None


class BlockScorer:
    """Scores users against ``items``, a float32 matrix, by the dot product of the embeddings."""

    def __init__(self, items: np.ndarray):
        self.items = items

    def screen(self, users: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return approximate scores, one row per user, and an error bound for each row."""
        magnitude = np.abs(users) @ np.abs(self.items).max(axis=0) + _MIN_MAGNITUDE
        return users @ self.items.T, magnitude * (
            2 * self.items.shape[1] * _UNIT_ROUNDOFF
        )

    def score(self, users: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Compute the exact score of each row-aligned (user, item) pair."""
        return np.einsum("ij,ij->i", users.astype(np.float64), items.astype(np.float64))

    def contenders(
        self, users: np.ndarray, k: int, excluded: ExcludedPairs
    ) -> tuple[np.ndarray, ...]:
        """Like ``screen``, but items that cannot be in the top ``k`` may get any low score."""
        return self.screen(users)

    def best(
        self, users: np.ndarray, k: int, excluded: ExcludedPairs = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the top ``k`` as per-user counts, flattened item indices and flattened scores.

        Ties go to the lower item index. ``excluded`` holds (user index, item index) pairs to skip.
        """
        with np.errstate(over="ignore", invalid="ignore"):
            approx_scores, error = self.contenders(users, k, excluded)
            if excluded is not None:
                approx_scores[excluded] = -np.inf
            kth = max(len(self.items) - k, 0)
            threshold = np.partition(approx_scores, kth, axis=1)[:, kth] - 2 * error
        # Negate the comparison so that a row that overflowed to NaN keeps all of its items.
        is_candidate = ~(approx_scores < threshold[:, None])
        if excluded is not None:
            is_candidate[excluded] = False
        user_idx, item_idx = np.divmod(np.flatnonzero(is_candidate), len(self.items))
        scores = np.empty(len(user_idx))
        for start in range(0, len(user_idx), _PAIRS_PER_RESCORING):
            batch = slice(start, start + _PAIRS_PER_RESCORING)
            scores[batch] = self.score(
                users[user_idx[batch]], self.items[item_idx[batch]]
            )
        rank = np.arange(len(user_idx)) - np.searchsorted(user_idx, user_idx)
        top_k = np.lexsort((item_idx, -scores, user_idx))[rank < k]
        return (
            np.bincount(user_idx[top_k], minlength=len(users)),
            item_idx[top_k],
            scores[top_k],
        )


class NetworkBlockScorer(BlockScorer):
    """Scores by a network's logit, one user and one cache-sized tile of items at a time.

    The first layer is the sum of a user part and an item part, so each is computed once. Every
    layer's output has an extra row of ones, which lets the next matrix product add the bias too.
    """

    def __init__(self, items: np.ndarray, network: Network):
        super().__init__(items)
        self._network = network
        self._user_weights, item_weights = np.hsplit(
            network[0].weights, [-items.shape[1]]
        )
        with np.errstate(over="ignore"):
            self._item_parts = (items @ item_weights.T).astype(np.float32)
        self._largest_parts = np.abs(self._item_parts).max(axis=0)

    def score(self, users: np.ndarray, items: np.ndarray) -> np.ndarray:
        return forward(self._network, np.hstack([users, items]))

    def screen(self, users: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        user_parts = self._user_parts(users)
        return self._logits(user_parts, self._item_parts), self._worst_error(user_parts)

    def contenders(
        self, users: np.ndarray, k: int, excluded: ExcludedPairs
    ) -> tuple[np.ndarray, ...]:
        if len(self.items) <= k + _EXTRA_CANDIDATES or not self._is_worth_bounding(
            len(users)
        ):
            return self.screen(users)
        is_excluded = np.zeros((len(users), len(self.items)), bool)
        if excluded is not None:
            is_excluded[excluded] = True
        approx_scores = np.empty(is_excluded.shape, np.float32)
        # Users with similar scores for the mean item tend to be close, which tightens the bounds.
        affinity = self.score(users, np.tile(self.items.mean(axis=0), (len(users), 1)))
        for group in np.array_split(
            np.argsort(affinity), math.ceil(len(users) / _USERS_PER_GROUP)
        ):
            approx_scores[group] = self._screen_group(
                users[group], k, is_excluded[group]
            )
        return approx_scores, self._worst_error(self._user_parts(users))

    def _is_worth_bounding(self, n_users: int) -> bool:
        n_units = sum(len(layer.bias) for layer in self._network)
        cost = (
            n_users
            * len(self.items)
            * sum(layer.weights.size for layer in self._network[1:])
        )
        return n_users >= _FEWEST_USERS and cost >= _WORK_PER_CUBED_UNIT * n_units**3

    def _screen_group(
        self, users: np.ndarray, k: int, is_excluded: np.ndarray
    ) -> np.ndarray:
        """Score items in the group centroid's rank order until no more can reach the top ``k``."""
        centroid = users.mean(axis=0, dtype=np.float64, keepdims=True)
        user_parts = self._user_parts(users)
        centroid_part = self._user_parts(centroid)
        centroid_scores = self._logits(centroid_part, self._item_parts)[0]
        order = np.argsort(-centroid_scores)
        n_head = k + _EXTRA_CANDIDATES
        head_scores = self._logits(user_parts, self._item_parts[order[:n_head]])

        kth_score = np.sort(
            np.where(is_excluded[:, order[:n_head]], -np.inf, head_scores)
        )[:, -k]
        error = self._worst_error(user_parts) + self._worst_error(centroid_part)
        max_increase = self._bound.rise(users - centroid)
        threshold = kth_score - max_increase - error
        # Negate the comparison so that a threshold that overflowed to NaN prunes nothing.
        depths = np.count_nonzero(~(centroid_scores < threshold[:, None]), axis=1)
        if depths.mean() > _MAX_CANDIDATE_FRACTION * len(order):
            return self._logits(user_parts, self._item_parts)
        # Pruned items stay well below the k-th score. A constant would slow down np.partition.
        scores = (
            centroid_scores[order]
            + (max_increase - 2 * error).astype(np.float32)[:, None]
        )
        scores[:, :n_head] = head_scores
        for start in range(n_head, depths.max(), self._tile_width):
            end = min(start + self._tile_width, depths.max())
            rows = np.flatnonzero(depths > start)
            item_parts = self._item_parts[order[start:end]]
            scores[rows, start:end] = self._logits(user_parts[rows], item_parts)
        return scores.take(np.argsort(order), axis=1)

    @cached_property
    def _bound(self) -> LogitBound:
        return LogitBound(self._network, self._user_weights.shape[1])

    @cached_property
    def _tile_width(self) -> int:
        max_units = max(len(layer.bias) for layer in self._network)
        return math.ceil(_NUMBERS_PER_TILE / max_units / _LANES) * _LANES

    def _user_parts(self, users: np.ndarray) -> np.ndarray:
        return users @ self._user_weights.T + self._network[0].bias

    def _logits(self, user_parts: np.ndarray, item_parts: np.ndarray) -> np.ndarray:
        first, *rest = self._network
        n_tiles = math.ceil(len(item_parts) / self._tile_width)
        width = math.ceil(len(item_parts) / n_tiles / _LANES) * _LANES

        tile = _aligned_ones(len(first.bias), width)
        zero = np.zeros(width, np.float32)
        outputs = [_aligned_ones(len(layer.bias) + 1, width) for layer in self._network]
        steps = [
            (
                np.c_[layer.weights, layer.bias].astype(np.float32),
                layer.activation,
                x,
                y[:-1],
            )
            for layer, x, y in zip(rest, outputs[:-1], outputs[1:], strict=True)
        ]
        logits = np.empty((len(user_parts), n_tiles * width), np.float32)
        with np.errstate():
            # With the default buffer size, NumPy would copy the rows before every broadcast.
            np.setbufsize(min(width, np.getbufsize()))
            for start in range(0, len(item_parts), width):
                parts = item_parts[start : start + width].T
                tile[:, : parts.shape[1]] = parts
                for user_idx, user_part in enumerate(
                    user_parts.astype(np.float32)[:, :, None]
                ):
                    x = activate(
                        first.activation, np.add(tile, user_part, outputs[0][:-1]), zero
                    )
                    for weights, activation, source, target in steps:
                        x = activate(
                            activation, np.matmul(weights, source, target), zero
                        )
                    logits[user_idx, start : start + width] = x[0]
        return logits[:, : len(item_parts)]

    def _worst_error(self, user_parts: np.ndarray) -> np.ndarray:
        """Bound the rounding error: total relative error times the logit without cancellation."""
        magnitude = np.abs(user_parts).astype(np.float32) + self._largest_parts
        for layer in self._network[1:]:
            magnitude = (magnitude + _MIN_MAGNITUDE) @ np.abs(layer.weights.T).astype(
                np.float32
            )
            magnitude += np.abs(layer.bias)
        n_ops = sum(len(layer.bias) + 16 for layer in self._network)
        return magnitude[:, 0] * (
            n_ops * _UNIT_ROUNDOFF * _MAX_ACTIVATION_SLOPE ** len(self._network)
        )


def create_block_scorer(items: np.ndarray, network: Network | None) -> BlockScorer:
    """Return a network scorer, or a dot-product scorer if ``network`` is None."""
    return BlockScorer(items) if network is None else NetworkBlockScorer(items, network)


def _aligned_ones(n_rows: int, n_cols: int) -> np.ndarray:
    """Allocate a cache-line-aligned matrix of ones so that SIMD instructions run at full speed."""
    buffer = np.ones(n_rows * n_cols + _LANES, np.float32)
    start = -buffer.ctypes.data % 64 // buffer.itemsize
    return buffer[start : start + n_rows * n_cols].reshape(n_rows, n_cols)
