"""A scoring network and its forward pass, for use inside tasks."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

NORM_EPSILON = 1e-5
ACTIVATIONS = ("relu", "gelu", "tanh", "none")

# Lookup table for the normal CDF on [-9, 9]; outside that range it is 0 or 1.
_CDF_REACH, _CDF_STEPS = 9, 256
_CDF_GRID = np.linspace(-_CDF_REACH, _CDF_REACH, 2 * _CDF_REACH * _CDF_STEPS + 1)
_CDF = np.array([(1 + math.erf(x / math.sqrt(2))) / 2 for x in _CDF_GRID])

# Inputs are scored in padded blocks of this many rows. Every row then takes the same BLAS code
# path, so a logit does not depend on other rows and equal inputs give bit-identical results.
_BLOCK_ROWS = 384


def normal_density(x: np.ndarray) -> np.ndarray:
    """Compute the standard normal PDF."""
    return np.exp(-0.5 * x * x) / math.sqrt(2 * math.pi)


def normal_cdf(x: np.ndarray) -> np.ndarray:
    """Approximate the standard normal CDF by a Taylor expansion around the nearest table entry."""
    clipped = np.clip(x, -_CDF_REACH, _CDF_REACH)
    index = np.rint((clipped + _CDF_REACH) * _CDF_STEPS).astype(np.intp)
    x0 = _CDF_GRID.take(index, mode="clip")
    dx = clipped - x0
    series = 1 + dx * (
        -x0 / 2 + dx * ((x0 * x0 - 1) / 6 + dx * x0 * (3 - x0 * x0) / 24)
    )
    return (_CDF.take(index, mode="clip") + normal_density(x0) * dx * series).astype(
        x.dtype
    )


def activate(name: str, x: np.ndarray, zero: np.ndarray | int = 0) -> np.ndarray:
    """Apply an activation in place. Pass a row of zeros as ``zero`` to let NumPy vectorise ReLU."""
    if name == "relu":
        return np.maximum(x, zero, out=x)
    if name == "gelu":
        return np.multiply(x, normal_cdf(x), out=x)
    if name == "tanh":
        return np.tanh(x, out=x)
    return x


@dataclass(frozen=True)
class Layer:
    """A dense layer, ``activation(weights @ x + bias)``, with one weight row per output unit."""

    weights: np.ndarray
    bias: np.ndarray
    activation: str

    def __post_init__(self):
        if self.activation not in ACTIVATIONS:
            raise ValueError(
                f"unknown activation {self.activation!r}; known: {ACTIVATIONS}"
            )

    def normalised(
        self,
        mean: np.ndarray,
        variance: np.ndarray,
        gain: np.ndarray,
        shift: np.ndarray,
    ) -> Layer:
        """Return a copy of this layer with batch normalisation folded into its weights and bias."""
        scale = gain / np.sqrt(variance + NORM_EPSILON)
        bias = (self.bias - mean) * scale + shift
        return Layer(self.weights * scale[:, None], bias, self.activation)


Network = Sequence[Layer]


def forward(network: Network, inputs: np.ndarray) -> np.ndarray:
    """Compute the float64 logit for each row of concatenated user and product embeddings."""
    logits = np.empty(len(inputs))
    block = np.zeros((inputs.shape[1], _BLOCK_ROWS), order="F")
    zero = np.zeros(_BLOCK_ROWS)
    for start in range(0, len(inputs), _BLOCK_ROWS):
        rows = inputs[start : start + _BLOCK_ROWS]
        block[:, : len(rows)] = rows.T
        x = block
        for layer in network:
            x = layer.weights @ x
            x += layer.bias[:, None]
            activate(layer.activation, x, zero)
        logits[start : start + len(rows)] = x[0, : len(rows)]
    return logits
