"""Test recommendations and scores from stored models against a brute-force reference."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from cartlight.functions.network import Layer, forward, normal_cdf
from cartlight.functions.top_k import create_block_scorer
from cartlight.models import stored
from cartlight.models.stored import StoredModel
from cartlight.operators import catalogue, pair_scores, shortlists
from cartlight.plans import monitoring
from tests.brute_force import ACTIVATIONS, ReferenceModel, sigmoid
from tests.support import (
    assert_records_equal,
    records,
    sql,
    collect_sorted_tuples,
    write_tables,
)


def expected_responses(folder):
    """Yield the expected response fields and top-k recommendations for each distinct request."""
    model = ReferenceModel(folder)
    for request in sql(folder, "SELECT DISTINCT * FROM rec_requests"):
        user = request["user_id"]
        k = 10 if request["k"] is None else request["k"]
        status = "ok" if user in model.users else "unknown_user"
        if user is None or not 1 <= k <= 50:
            status = "invalid"
        response = {
            "request_id": request["request_id"],
            "user_id": user,
            "status": status,
        }
        yield response, model.top(user, k) if status == "ok" else []


def test_pair_scores_and_log_loss_match_reference_for_each_network(spark, folder):
    model = ReferenceModel(folder)
    scores = {}
    losses = defaultdict(list)
    for user, product, label, fold in collect_sorted_tuples(
        sql(folder, "FROM pair_labels")
    ):
        if user in model.users and product in model.items:
            for network in model.networks:
                logit = model.logits(user, [product], network)[0]
                scores[network, user, product] = sigmoid(logit)
                losses[network, fold].append(
                    (label, np.logaddexp(0, -logit if label else logit))
                )
    assert_records_equal(
        monitoring.score_pairs_by_network(spark, folder),
        [
            {"network": network, "user_id": user, "product_id": product, "score": score}
            for (network, user, product), score in scores.items()
        ],
    )
    assert_records_equal(
        monitoring.network_log_loss(spark, folder),
        [
            {
                "network": network,
                "fold": fold,
                "n_rows": len(rows),
                "log_loss": np.mean([loss for _, loss in rows]),
                "weighted_log_loss": np.mean(
                    [loss * (3 if label else 1) for label, loss in rows]
                ),
            }
            for (network, fold), rows in losses.items()
        ],
    )


def test_popularity_bias(spark, folder):
    model = ReferenceModel(folder)
    recs = [product for user in model.users for product in model.listed(user, 10)]
    sales = Counter(row["product_id"] for row in sql(folder, "FROM prior_lines"))
    del sales[None]
    best_sellers = set(sorted(sales, key=lambda p: (-sales[p], p))[: len(sales) // 10])

    def safe_divide(numerator, denominator):
        return numerator / denominator if denominator else None

    expected = {
        "n_listed": len(recs),
        "distinct_products": len(set(recs)),
        "coverage": safe_divide(len(set(recs)), len(model.items)),
        "best_seller_share": safe_divide(
            sum(p in best_sellers for p in recs), len(recs)
        ),
        "purchase_share": safe_divide(
            sum(sales[p] for p in best_sellers), sales.total()
        ),
    }
    assert_records_equal(
        monitoring.recommendation_popularity_bias(spark, folder), [expected]
    )


def test_small_shortlists_reach_recall_on_clustered_embeddings(spark, tmp_path):
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(24, 16))

    def sample_vectors(count):
        vectors = centroids[np.arange(count) % len(centroids)] + rng.normal(
            0, 0.2, (count, 16)
        )
        return list(enumerate(vectors.tolist()))

    tables = {
        "user_vectors": sample_vectors(2000),
        "item_vectors": sample_vectors(6000),
    }
    model = StoredModel.load(spark, write_tables(tmp_path, tables), network=None)
    candidates = shortlists.find_shortlists(
        model.catalogue, model.users, 10, 0.98, seed=1
    )
    assert candidates.length < 600

    approx_df = model.ranked_rows(
        shortlists.approximate_top_k(model.catalogue, model.users, 10)
    )
    n_hits = approx_df.join(
        model.recommend(10), ["user_id", "product_id"], "left_semi"
    ).count()
    assert n_hits >= 0.93 * 2000 * 10


def test_small_shortlists_reach_recall_on_unclustered_embeddings(spark, tmp_path):
    rng = np.random.default_rng(4)
    tables = {
        f"{entity}_vectors": list(enumerate(rng.normal(size=(count, 6)).tolist()))
        for entity, count in (("user", 4_000), ("item", 20_000))
    }
    model = StoredModel.load(spark, write_tables(tmp_path, tables), network=None)
    candidates = shortlists.find_shortlists(
        model.catalogue, model.users, 10, 0.95, seed=42
    )
    assert candidates.length < 0.1 * 20_000
    assert candidates.users.select("neighbourhood").distinct().count() <= 4_000 / 32

    approx_df = model.ranked_rows(
        shortlists.approximate_top_k(model.catalogue, model.users, 10, 0.95)
    )
    n_hits = approx_df.join(
        model.recommend(10), ["user_id", "product_id"], "left_semi"
    ).count()
    assert n_hits >= 0.9 * 4_000 * 10


def test_scores_are_unchanged_above_weight_and_broadcast_limits(
    spark, odd, monkeypatch
):
    expected = collect_sorted_tuples(monitoring.score_pairs_by_network(spark, odd))
    monkeypatch.setattr(stored, "MAX_WEIGHTS", 110)
    monkeypatch.setattr(pair_scores, "MAX_BROADCAST_VECTORS", 5)
    assert len(stored.list_network_groups(spark, odd)) > 1
    assert (
        collect_sorted_tuples(monitoring.score_pairs_by_network(spark, odd)) == expected
    )


def test_gelu_is_exact():
    x = np.r_[np.linspace(-12, 12, 9973), -1e300, 1e300]
    assert np.allclose(
        x * normal_cdf(x), ACTIVATIONS["gelu"](x), rtol=1e-14, atol=1e-14
    )


@settings(deadline=None, max_examples=200, database=None)
@given(
    seed=st.integers(0, 2**32),
    activation=st.sampled_from(["relu", "gelu", "tanh", None]),
    scale=st.sampled_from([1e-30, 1.0, 1e4, 1e19, 3e37]),
    spread=st.sampled_from([0.0, 1e-7, 1.0]),
    k=st.integers(1, 45),
)
def test_float32_prefilter_preserves_top_k(seed, activation, scale, spread, k):
    """Cover tied items, differences below float32 precision and float32 overflow."""
    rng = np.random.default_rng(seed)
    users = (rng.normal(size=(5, 3)) * scale).astype(np.float32)
    items = ((1 + spread * rng.normal(size=(40, 3))) * scale).astype(np.float32)
    network = activation and [
        Layer(rng.normal(size=shape), rng.normal(size=shape[0]), name)
        for shape, name in [
            ((7, 6), activation),
            ((4, 7), activation),
            ((1, 4), "none"),
        ]
    ]
    is_excluded = rng.random((5, 40)) < np.array([[0], [0], [0.3], [0.9], [1]])
    lengths, top_items, _ = create_block_scorer(items, network).best(
        users, k, np.nonzero(is_excluded)
    )

    for user, actual in enumerate(np.split(top_items, np.cumsum(lengths)[:-1])):
        pairs = np.hstack([np.tile(users[user], (40, 1)), items]).astype(float)
        scores = (
            forward(network, pairs)
            if network
            else np.einsum("ij,ij->i", *np.hsplit(pairs, 2))
        )
        allowed = [
            item
            for item in np.argsort(-scores, kind="stable")
            if not is_excluded[user, item]
        ]
        assert actual.tolist() == allowed[:k]
