"""Tests for preprocessing: representations, ID mappings, scaling and activity filters."""

import json
import random
from collections import Counter
from pathlib import Path

import pytest
from cartlight.operators import activity
from cartlight.plans import interactions
from cartlight.plans.features import user_features_raw
from tests.support import create_dataframe, sql, collect_sorted_tuples

PAIRS_SCHEMA = "user_id long, product_id long"
COUNTS_SCHEMA = f"{PAIRS_SCHEMA}, purchases long"


def k_core_brute_force(counts, min_purchases):
    while True:
        user_totals, product_totals = Counter(), Counter()
        for user, product, purchases in counts:
            user_totals[user] += purchases
            product_totals[product] += purchases
        remaining = [
            row
            for row in counts
            if min(user_totals[row[0]], product_totals[row[1]]) >= min_purchases
        ]
        if len(remaining) == len(counts):
            return sorted(remaining)
        counts = remaining


def test_user_features_match_hand_computed_values(spark, shop):
    assert collect_sorted_tuples(user_features_raw(spark, shop)) == [
        (5, 1, 2, 2, 1 / 2, 1.5, 0, 9),
        (6, 1, 1, 1, 0, 1, 4, 12),
        (9, 1, 3, 3, 2 / 3, 2, 6, 21),
    ]


def test_activity_core(spark, folder):
    counts = collect_sorted_tuples(
        sql(folder, "SELECT user_id, product_id, count(*) FROM purchases GROUP BY ALL")
    )
    assert collect_sorted_tuples(
        interactions.activity_core(spark, folder)
    ) == k_core_brute_force(counts, 5)


def test_cascading_removals_converge_in_few_passes(spark, monkeypatch):
    """User n and product n have exactly five purchases until their chain neighbour is removed.

    Their IDs are scattered among enough other pairs at the threshold to fill several tasks.
    """
    ids = random.Random(1).sample(range(10**6), 40_000)
    chain = [(ids[n], ids[n], 2) for n in range(1500)]
    chain += [(ids[n + 1], ids[n], 3) for n in range(1500)]
    core_rows = [(ids[1500], -1, 5), *((node_id, node_id, 5) for node_id in ids[1501:])]
    passes, original_fn = [], activity._doomed_ids
    monkeypatch.setattr(
        activity, "_doomed_ids", lambda *args: passes.append(1) or original_fn(*args)
    )
    monkeypatch.setattr(activity, "PAIRS_PER_PEELING_TASK", 4_000)
    assert collect_sorted_tuples(
        activity.filter_k_core(
            create_dataframe(spark, chain + core_rows, COUNTS_SCHEMA), 5
        )
    ) == sorted(core_rows)
    assert len(passes) <= 2


def test_k_core_with_removals_across_many_tasks(spark, monkeypatch):
    rng = random.Random(5)
    pairs = {(rng.randrange(40), rng.randrange(40)) for _ in range(170)}
    counts = [(*pair, rng.randrange(1, 4)) for pair in sorted(pairs)]
    monkeypatch.setattr(activity, "PAIRS_PER_PEELING_TASK", 50)
    expected = k_core_brute_force(counts, 5)
    assert 0 < len(expected) < len(counts)
    assert (
        collect_sorted_tuples(
            activity.filter_k_core(create_dataframe(spark, counts, COUNTS_SCHEMA), 5)
        )
        == expected
    )
