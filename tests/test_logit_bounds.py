"""Tests that pruning candidates with logit bounds keeps the network's top-k results exact."""

from itertools import pairwise

import numpy as np
import pytest

from cartlight.functions import top_k
from cartlight.functions.logit_bound import LogitBound
from cartlight.functions.network import ACTIVATIONS, Layer, forward

K = 10


def random_model(activation, taste, widths=(8, 12, 6, 1), last="none"):
    rng = np.random.default_rng(0)
    shapes = list(pairwise(widths))
    activations = [activation] * (len(shapes) - 1) + [last]
    layers = [
        Layer(rng.normal(size=(units, inputs)) / 3, rng.normal(size=units) / 3, name)
        for (inputs, units), name in zip(shapes, activations, strict=True)
    ]
    users = rng.normal(0.5, taste, (150, 4)).astype(np.float32)
    # Duplicate every item vector to create ties.
    items = np.tile(rng.normal(size=(500, 4)).astype(np.float32), (2, 1))
    return users, items, layers


def compute_all_logits(users, items, layers):
    pairs = np.hstack(
        [np.repeat(users, len(items), axis=0), np.tile(items, (len(users), 1))]
    )
    return forward(layers, pairs).reshape(len(users), -1)


def assert_matches_brute_force(users, items, layers, is_excluded):
    logits = np.where(is_excluded, -np.inf, compute_all_logits(users, items, layers))
    ranked = np.argsort(-logits, stable=True)[:, :K]
    expected = [row[~mask[row]] for row, mask in zip(ranked, is_excluded, strict=True)]
    lengths, top_items, _ = top_k.create_block_scorer(items, layers).best(
        users, K, np.nonzero(is_excluded)
    )
    assert lengths.tolist() == [len(row) for row in expected]
    assert top_items.tolist() == np.concatenate(expected).tolist()


def test_most_candidates_are_pruned_for_similar_users(monkeypatch):
    users, items, layers = random_model("relu", taste=0.02)
    original_activate = top_k.activate
    scored_counts = []

    def count_and_activate(name, x, zero):
        scored_counts.append(x.size if name == "none" else 0)
        return original_activate(name, x, zero)

    monkeypatch.setattr(top_k, "activate", count_and_activate)
    assert_matches_brute_force(
        users, items, layers, np.zeros((len(users), len(items)), bool)
    )
    assert 0 < sum(scored_counts) < len(users) * len(items) / 4


@pytest.mark.parametrize("activation", ACTIVATIONS)
@pytest.mark.parametrize("taste", [0, 0.02, 0.1, 3])
def test_top_k_is_exact_across_user_variance_and_exclusions(
    activation, taste, monkeypatch
):
    monkeypatch.setattr(top_k, "_NUMBERS_PER_TILE", 500)
    users, items, layers = random_model(activation, taste)
    users[-1] = -5
    ranks = np.argsort(np.argsort(-compute_all_logits(users, items, layers)))
    n_excluded = np.r_[len(items), len(items) - 3, np.arange(len(users) - 2) % 60]
    assert_matches_brute_force(users, items, layers, ranks < n_excluded[:, None])


@pytest.mark.parametrize("side", [0, 1])
def test_float32_overflow_does_not_prune_valid_candidates(side):
    users, items, layers = model = random_model("relu", taste=0.02)
    model[side][7], model[side][8] = 3e38, -3e38
    assert_matches_brute_force(
        users, items, layers, np.zeros((len(users), len(items)), bool)
    )


@pytest.mark.parametrize("activation", ACTIVATIONS)
@pytest.mark.parametrize("widths", [(8, 1), (8, 1, 1), (8, 2, 2, 1), (8, 12, 6, 1)])
def test_logit_increase_never_exceeds_bound(activation, widths):
    users, items, layers = random_model(activation, 0.1, widths, last=activation)
    logits = compute_all_logits(users, 3 * items, layers)
    max_increase = LogitBound(layers, 4).rise(users.astype(float) - users[0])
    assert np.isfinite(max_increase).all()
    assert ((logits - logits[0]).max(axis=1) <= max_increase + 1e-12).all()


@pytest.mark.parametrize("number", [0, 1, 2])
def test_zero_weight_layer_ties_all_products(number):
    users, items, layers = random_model("relu", taste=0.02)
    layers[number].weights[:] = 0
    assert_matches_brute_force(
        users, items, layers, np.zeros((len(users), len(items)), bool)
    )
