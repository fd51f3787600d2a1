"""Tests for negative sampling: exact counts, exclusion of positives, uniformity and determinism."""

from collections import Counter, defaultdict
from itertools import permutations

import pytest

from cartlight.operators import negatives
from cartlight.operators.negatives import sample_negatives
from cartlight.plans.interactions import label_last_orders
from tests.brute_force import sets_by_user
from tests.support import create_dataframe, sql, collect_sorted_tuples

N_ITEMS = 20
PURCHASED_ITEMS_BY_USER = {
    1: {7},
    2: {0, 1, 18, 19},
    3: set(range(0, 20, 2)),
    4: set(range(20)) - {13},
    5: set(range(20)),
    6: set(range(3, 14)),
}


def positives(spark):
    rows = [
        (user, item)
        for user, items in PURCHASED_ITEMS_BY_USER.items()
        for item in items
    ]
    return create_dataframe(spark, rows, "user_id long, item_idx long")


def assert_valid_negatives(samples, purchases, catalogue, per_positive):
    samples_by_user = defaultdict(list)
    for user, item in samples:
        samples_by_user[user].append(item)
    assert set(samples_by_user) <= set(purchases)
    for user, purchased_items in purchases.items():
        candidates = catalogue - purchased_items
        expected_count = per_positive * len(purchased_items)
        assert len(samples_by_user[user]) == (expected_count if candidates else 0)
        assert set(samples_by_user[user]) <= candidates
        if expected_count <= len(candidates):
            assert len(set(samples_by_user[user])) == expected_count


def assert_uniform(counts, outcomes):
    """Assert the chi-squared statistic is less than five standard deviations above its mean."""
    expected = counts.total() / len(outcomes)
    dof = len(outcomes) - 1
    chi_squared = sum(
        (counts[outcome] - expected) ** 2 / expected for outcome in outcomes
    )
    assert set(counts) <= set(outcomes)
    assert chi_squared < dof + 5 * (2 * dof) ** 0.5


@pytest.mark.parametrize("per_positive", [0, 1, 4])
def test_sampling_for_users_with_few_most_or_all_items(spark, per_positive):
    samples = collect_sorted_tuples(
        sample_negatives(positives(spark), "user_id", N_ITEMS, per_positive)
    )
    pairs = [(user, item) for user, _, item in samples]
    assert_valid_negatives(
        pairs, PURCHASED_ITEMS_BY_USER, set(range(N_ITEMS)), per_positive
    )
    assert [n for user, n, _ in samples if user == 2] == list(
        range(1, 4 * per_positive + 1)
    )


def test_samples_depend_on_seed_but_not_partitioning_or_block_size(spark, monkeypatch):
    baseline = collect_sorted_tuples(
        sample_negatives(positives(spark), "user_id", N_ITEMS, 2)
    )
    assert (
        collect_sorted_tuples(
            sample_negatives(positives(spark), "user_id", N_ITEMS, 2, seed=1)
        )
        != baseline
    )
    monkeypatch.setattr(negatives, "ITEMS_PER_BLOCK", 3)
    assert (
        collect_sorted_tuples(
            sample_negatives(positives(spark).repartition(5), "user_id", N_ITEMS, 2)
        )
        == baseline
    )


@pytest.mark.parametrize("n_items", [4, 6, 8, 9, 30])
def test_sampled_pairs_are_uniform(spark, n_items):
    positives_df = spark.range(20_000).selectExpr("id as user_id", "2L as item_idx")
    items = [
        row[2]
        for row in collect_sorted_tuples(
            sample_negatives(positives_df, "user_id", n_items, 2)
        )
    ]
    pair_counts = Counter(zip(items[::2], items[1::2], strict=True))
    assert_uniform(pair_counts, list(permutations(set(range(n_items)) - {2}, 2)))


def test_sampling_with_replacement_is_uniform(spark):
    positives_df = spark.range(2000).selectExpr("id as user_id", "2L as item_idx")
    samples = collect_sorted_tuples(sample_negatives(positives_df, "user_id", 6, 9))
    assert_uniform(Counter(item for *_, item in samples), [0, 1, 3, 4, 5])


def test_last_orders_are_labelled_using_prior_id_mappings(spark, folder):
    prior_purchases = sets_by_user(folder, "FROM purchases WHERE source = 'prior'")
    users = sorted(prior_purchases)
    items = sorted(set().union(*prior_purchases.values()))
    last_purchases = {
        users.index(user): {
            items.index(product) for product in products if product in items
        }
        for user, products in sets_by_user(
            folder, "FROM purchases WHERE source = 'last'"
        ).items()
        if user in prior_purchases
    }
    pairs = collect_sorted_tuples(label_last_orders(spark, folder, negatives=2))
    positive_pairs = [(user, item) for user, item, label in pairs if label]
    assert positive_pairs == sorted(
        (user, item)
        for user, user_items in last_purchases.items()
        for item in user_items
    )
    negative_pairs = [(user, item) for user, item, label in pairs if not label]
    assert_valid_negatives(negative_pairs, last_purchases, set(range(len(items))), 2)
