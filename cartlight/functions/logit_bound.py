"""Upper bounds on the logit increase between two users for any product, for use inside tasks.

An activation's output delta is its input delta times its midpoint slope, plus a *residual* bounded
by a fraction of that input delta. The logit delta is linear in the user delta and the residuals.
Assigning a positive Lagrange multiplier to each residual constraint gives a quadratic whose
maximum, if it exists, is an upper bound. The multipliers affect only the tightness of the bound,
not its validity.
"""

from __future__ import annotations

from contextlib import suppress

import numpy as np

from cartlight.functions.network import Network

# (midpoint, radius) of each activation's slope range.
_SLOPES = {
    "relu": (0.5, 0.5),
    "gelu": (0.5, 0.63),
    "tanh": (0.5, 0.5),
    "none": (1.0, 0.0),
}
_BOUND_ITERATIONS = 4
# Reducing the quadratic's curvature by this margin raises its maximum enough to cover rounding.
_MARGIN = 1e-4


class LogitBound:
    """Logit bounds for a ``network`` whose first ``user_dim`` inputs are the user embedding."""

    def __init__(self, network: Network, user_dim: int):
        self._inputs, self._bounds = user_dim, []
        # Each delta is a row of coefficients: the user embedding's first, then the residuals'.
        width = user_dim + sum(
            len(layer.bias) for layer in network if layer.activation != "none"
        )
        self._limits = np.zeros((width, width))
        layer_slices = []
        start = user_dim
        delta = np.eye(user_dim, width)
        for layer in network:
            midpoint, radius = _SLOPES[layer.activation]
            preact = layer.weights[:, : len(delta)] @ delta
            delta = midpoint * preact
            if radius:
                cur = slice(start, start + len(preact))
                self._limits[cur], delta[:, cur] = radius * preact, np.eye(len(preact))
                layer_slices.append(cur)
                start = cur.stop
        self._logit = delta[0]
        with suppress(np.linalg.LinAlgError), np.errstate(all="ignore"):
            self._tighten(self._first_prices(layer_slices))

    def rise(self, deltas: np.ndarray) -> np.ndarray:
        """Return an upper bound on the logit increase for each row of user embedding ``deltas``."""
        bound = np.full(len(deltas), np.inf)
        for slope, norm_matrix in self._bounds:
            bound = np.fmin(
                bound, deltas @ slope + np.linalg.norm(deltas @ norm_matrix.T, axis=1)
            )
        return bound

    def _first_prices(self, layer_slices: list[slice]) -> np.ndarray:
        """Compute the initial Lagrange multipliers, from the last layer to the first.

        Each layer gets twice the smallest multiplier for which the quadratic has a maximum.
        """
        lambdas = np.zeros(len(self._logit))
        for cur in reversed(layer_slices):
            tail = slice(cur.stop, None)
            gram = self._limits[tail].T @ (lambdas[tail, None] * self._limits[tail])
            coupling = np.linalg.solve(
                np.diag(lambdas[tail]) - gram[tail, tail], gram[tail, cur]
            )
            min_lambda = np.linalg.eigvalsh(
                gram[cur, cur] + gram[cur, tail] @ coupling
            )[-1]
            lambdas[cur] = 2 * min_lambda if min_lambda > 0 else 1
        return lambdas[self._inputs :]

    def _tighten(self, lambdas: np.ndarray) -> None:
        """Increase the multipliers of constraints violated at the maximum; decrease the others."""
        slope, resid_weights = np.split(self._logit, [self._inputs])
        feasible = lambdas
        for _ in range(_BOUND_ITERATIONS):
            scale = np.sqrt(lambdas)
            a_user, a_resid = np.hsplit(
                scale[:, None] * self._limits[len(slope) :], [len(slope)]
            )
            a_resid = a_resid / scale
            try:
                chol = np.linalg.cholesky(
                    (1 - _MARGIN) * np.eye(len(scale)) - a_resid.T @ a_resid
                )
            except np.linalg.LinAlgError:
                lambdas = np.sqrt(lambdas * feasible)
                continue
            chol_inv = np.linalg.inv(chol)
            linear = chol_inv @ (resid_weights / scale)
            cross = chol_inv @ (a_resid.T @ a_user)
            norm_matrix = np.vstack([a_user, cross])
            linear_norm = np.linalg.norm(linear)
            self._bounds.append((slope + linear @ cross, linear_norm * norm_matrix))

            resid = (
                chol_inv.T
                @ np.c_[cross, linear * np.linalg.norm(norm_matrix) / linear_norm]
            )
            limits = a_resid @ resid + np.pad(a_user, [(0, 0), (0, 1)])
            ratio = np.linalg.norm(resid, axis=1) / np.linalg.norm(limits, axis=1)
            feasible = lambdas
            lambdas = lambdas * np.sqrt(np.nan_to_num(ratio, nan=1).clip(0.01, 100))
