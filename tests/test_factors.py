"""Tests for latent factors: exact least squares on small tables, ranking quality on larger ones."""

from pathlib import Path

import numpy as np
import pytest

from cartlight.models.factors import FactorSettings, fit_factors
from cartlight.models.stored import StoredModel
from cartlight.operators import sharding
from cartlight.plans import factors
from tests.brute_force import ReferenceModel, roc_auc, mean_metrics, sets_by_user
from tests.support import create_dataframe, records, sql, collect_sorted_tuples


def vectors_by_id(vectors_df):
    rows = records(vectors_df)
    vectors = {
        (row["side"], row["original_id"]): np.array(row["embedding"]) for row in rows
    }
    assert len(vectors) == len(rows)
    return vectors


def mean_user_auc(purchases, users, scorer):
    """Return the mean per-user ROC AUC, treating purchased products as positives."""
    products = sorted(set().union(*purchases.values()))
    score_user = scorer(products)
    return np.mean(
        [roc_auc(score_user(u), np.isin(products, [*purchases[u]])) for u in users]
    )


def make_dot_product_scorer(vectors):
    def scorer(products):
        item_vectors = np.array(
            [vectors.get(("item", product), np.zeros(64)) for product in products]
        )
        return lambda user: item_vectors @ vectors["user", user]

    return scorer


def get_logged_objectives(caplog):
    return [
        record.args[1] for record in caplog.records if record.name.endswith("factors")
    ]


def make_popularity_scorer(folder):
    query = "SELECT product_id, count(DISTINCT user_id) FROM purchases GROUP BY 1"
    buyer_counts = [count for _, count in collect_sorted_tuples(sql(folder, query))]
    return lambda products: lambda user: buyer_counts


@pytest.mark.parametrize(("shard_rows", "max_tasks"), [(1000, 100), (12, 100), (12, 3)])
def test_als_iteration_solves_least_squares_exactly(
    spark, monkeypatch, caplog, shard_rows, max_tasks
):
    """With small shards, product 0 and user 0 are split, so their normal equations must be summed."""
    monkeypatch.setattr(sharding, "MAX_SHARD_ROWS", shard_rows)
    monkeypatch.setattr(sharding, "MAX_TASKS", max_tasks)
    caplog.set_level("INFO", "cartlight")
    rng = np.random.default_rng(1)
    purchases = rng.random((30, 25)) < 0.1
    purchases[0] = purchases[:, 0] = True
    initial = {"user": rng.normal(size=(30, 3)), "item": rng.normal(size=(25, 3))}
    stored_rows = [
        (side, n, row.tolist())
        for side in initial
        for n, row in enumerate(initial[side])
    ]
    settings = FactorSettings(rank=3, sweeps=1)

    def solve(matrix, fixed_factors, priors):
        penalty = settings.regularisation
        weighted = [fixed_factors.T * (1 + settings.confidence * row) for row in matrix]
        return np.array(
            [
                np.linalg.solve(
                    w @ fixed_factors + penalty * np.eye(3), w @ row + penalty * prior
                )
                for w, row, prior in zip(weighted, matrix, priors, strict=True)
            ]
        )

    expected = {"user": solve(purchases, initial["item"], initial["user"])}
    expected["item"] = solve(purchases.T, expected["user"], initial["item"])
    factors_df = fit_factors(
        create_dataframe(
            spark, np.argwhere(purchases).tolist(), "user_id long, product_id long"
        ),
        settings,
        create_dataframe(
            spark, stored_rows, "side string, original_id long, embedding array<float>"
        ),
    )
    actual = vectors_by_id(factors_df)
    assert len(actual) == 55
    for (side, original_id), vector in actual.items():
        assert vector == pytest.approx(expected[side][original_id], abs=1e-5)
    scores = expected["user"] @ expected["item"].T
    errors = (1 + settings.confidence * purchases) * (purchases - scores) ** 2
    l2_term = sum(((expected[side] - initial[side]) ** 2).sum() for side in initial)
    assert get_logged_objectives(caplog) == [
        pytest.approx(errors.sum() + settings.regularisation * l2_term)
    ]


@pytest.mark.parametrize("tables", ["odd", "empty"])
def test_every_purchased_or_stored_id_gets_a_vector(spark, request, tables, out):
    folder = request.getfixturevalue(tables)
    purchases = sets_by_user(folder, "FROM purchases")
    purchase_keys = {("user", user) for user in purchases}
    purchase_keys |= {
        ("item", product) for products in purchases.values() for product in products
    }
    stored = vectors_by_id(StoredModel.load(spark, folder).vectors())
    Path(f"{out}/version-1").mkdir(parents=True)

    result = factors.retrain_with_new_orders(
        spark, folder, out, FactorSettings(sweeps=1)
    )
    assert set(vectors_by_id(result)) == purchase_keys | set(stored)
    for side, original_id, status, vector in collect_sorted_tuples(result):
        key = side, original_id
        status_if_stored = "refreshed" if key in purchase_keys else "kept"
        assert status == (status_if_stored if key in stored else "new")
        assert np.isfinite(vector).all() and (
            status != "kept" or vector == stored[key].tolist()
        )
    written_df = StoredModel.load(spark, f"{out}/version-2", network=None).vectors()
    assert collect_sorted_tuples(written_df) == collect_sorted_tuples(
        result.drop("status")
    )


def test_factors_rank_purchases_better_than_popularity(spark, medium, caplog):
    caplog.set_level("INFO", "cartlight")
    purchases = sets_by_user(medium, "FROM purchases")
    vectors = vectors_by_id(factors.fit_latent_factors(spark, medium))
    *improvements, last_improvement = (
        -np.diff(get_logged_objectives(caplog)) / get_logged_objectives(caplog)[1:]
    )
    assert min(improvements) > FactorSettings().tolerance >= last_improvement >= 0
    assert {len(vector) for vector in vectors.values()} == {64}
    model_auc = mean_user_auc(purchases, purchases, make_dot_product_scorer(vectors))
    assert model_auc > mean_user_auc(
        purchases, purchases, make_popularity_scorer(medium)
    )


def test_recommendations_beat_popularity_on_the_next_order(spark, medium):
    recs_pdf = (
        factors.latent_factor_recommendations(spark, medium)
        .toPandas()
        .sort_values("rank")
    )
    recs_by_user = recs_pdf.groupby("user_id")["product_id"].agg(list).to_dict()
    assert set(recs_by_user) == set(
        sets_by_user(medium, "FROM purchases WHERE source = 'prior'")
    )
    assert all(len(set(recs)) == 10 for recs in recs_by_user.values())

    last_orders = sets_by_user(medium, "FROM purchases WHERE source = 'last'")
    ground_truth = {
        user: products for user, products in last_orders.items() if user in recs_by_user
    }
    query = """SELECT product_id FROM purchases WHERE source = 'prior'
               GROUP BY 1 ORDER BY count(DISTINCT user_id) DESC, 1"""
    popular_products = [row["product_id"] for row in sql(medium, query)]
    baseline = mean_metrics(lambda user: popular_products, ground_truth, 10)
    assert (
        mean_metrics(recs_by_user.get, ground_truth, 10)["recall_at_k"]
        > baseline["recall_at_k"]
    )


def test_retraining_improves_auc_for_known_and_new_users(spark, medium):
    purchases = sets_by_user(medium, "FROM purchases")
    known_users = set(ReferenceModel(medium).users)
    stored_scorer = make_dot_product_scorer(
        vectors_by_id(StoredModel.load(spark, medium).vectors())
    )
    retrained_scorer = make_dot_product_scorer(
        vectors_by_id(factors.retrain_with_new_orders(spark, medium))
    )
    refreshed_users = known_users & set(purchases)
    new_users = set(purchases) - known_users
    assert mean_user_auc(purchases, refreshed_users, retrained_scorer) > mean_user_auc(
        purchases, refreshed_users, stored_scorer
    )
    assert mean_user_auc(purchases, new_users, retrained_scorer) > mean_user_auc(
        purchases, new_users, make_popularity_scorer(medium)
    )


@pytest.mark.parametrize("warm", [True, False])
def test_small_catalogue_aggregation_matches_shuffle_solver(
    spark, monkeypatch, caplog, warm
):
    caplog.set_level("INFO", "cartlight")
    rng = np.random.default_rng(2)
    settings = FactorSettings(rank=3, sweeps=3)
    purchases = np.argwhere(rng.random((200, 3)) < 0.5) - 1
    pairs = create_dataframe(spark, purchases.tolist(), "user_id long, product_id long")
    keys = [
        (side, original_id)
        for side in ("user", "item")
        for original_id in range(0, 300, 2)
    ]
    stored_rows = [(*key, rng.normal(size=3).tolist()) for key in keys]
    schema = "side string, original_id long, embedding array<float>"
    stored_df = create_dataframe(spark, stored_rows, schema) if warm else None
    with monkeypatch.context() as patch:
        patch.delattr("cartlight.models.factors._Solver")
        aggregated = vectors_by_id(fit_factors(pairs, settings, stored_df))
        objectives = get_logged_objectives(caplog)

    caplog.clear()
    monkeypatch.setattr("cartlight.models.factors.MAX_SUMMED_TERMS", 0)
    shuffled = vectors_by_id(fit_factors(pairs, settings, stored_df))
    assert aggregated == {
        key: pytest.approx(vector, abs=1e-6) for key, vector in shuffled.items()
    }
    assert objectives == pytest.approx(get_logged_objectives(caplog))


def test_catalogue_too_large_for_one_task_is_aggregated_in_chunks(
    spark, monkeypatch, caplog
):
    caplog.set_level("INFO", "cartlight")
    rng = np.random.default_rng(3)
    settings = FactorSettings(rank=3, sweeps=2)
    purchases = np.argwhere(rng.random((200, 5)) < 0.4)
    pairs = create_dataframe(spark, purchases.tolist(), "user_id long, product_id long")
    stored_rows = [
        (side, n, rng.random(3).tolist()) for side in ("user", "item") for n in (1, 4)
    ]
    stored_df = create_dataframe(
        spark, stored_rows, "side string, original_id long, embedding array<float>"
    )
    monkeypatch.delattr("cartlight.models.factors._Solver")
    unchunked = vectors_by_id(fit_factors(pairs, settings, stored_df))
    objectives = get_logged_objectives(caplog)

    caplog.clear()
    monkeypatch.setattr("cartlight.models.factors.MAX_SUMMED_TERMS", 18)
    chunked = vectors_by_id(fit_factors(pairs, settings, stored_df))
    assert chunked == {
        key: pytest.approx(vector, abs=1e-9) for key, vector in unchunked.items()
    }
    assert get_logged_objectives(caplog) == pytest.approx(objectives, rel=1e-12)
