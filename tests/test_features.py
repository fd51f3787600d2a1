"""Tests for user features on skewed data, where one user has most of the order lines."""

import pytest
from pyspark.sql.functions import col

from cartlight.operators import features
from cartlight.operators.features import build_user_features
from tests.support import create_dataframe, collect_sorted_tuples
from tests.test_scale import get_query_plan


def test_distinct_counts_do_not_expand_rows(spark, capsys):
    orders = create_dataframe(
        spark,
        [
            (1, 7, 2, None),
            (2, 7, 5, None),
            (2, 7, 5, None),
            (2, 8, None, 9),
            (3, None, 1, 1),
        ],
        "order_id long, user_id long, order_dow long, order_hour_of_day long",
    )
    rows = [
        (order, product, 3, order % 2)
        for order in (1, 2, 3)
        for product in (*range(50), None)
    ]
    schema = "order_id long, product_id long, add_to_cart_order long, reordered long"
    lines = create_dataframe(spark, rows, schema)
    assert "Expand" not in get_query_plan(build_user_features(orders, lines), capsys)
    assert collect_sorted_tuples(
        build_user_features(orders, lines, is_late=col("order_id") > 1)
    ) == [
        (7, 2, 150, 50, 1 / 3, 3.0, 4.0, None, False),
        (8, 1, 50, 50, 0.0, 3.0, None, 9.0, True),
    ]


@pytest.mark.parametrize("busy_users", [0, 1, 2])
def test_preaggregates_orders_and_merges_skewed_user_totals(
    spark, monkeypatch, capsys, busy_users
):
    monkeypatch.setattr(features, "BUSY_ABOVE_ORDERS", 5)
    monkeypatch.setattr(features, "MAX_BUSY_USERS", busy_users)
    user_ids = [7] * 20 + [8] * 10 + [9]
    rows = [(order, user, order % 2, None) for order, user in enumerate(user_ids)]
    schema = "order_id long, user_id long, order_dow long, order_hour_of_day long"
    orders = create_dataframe(spark, rows, schema)
    rows = [
        (order, product, 3, 1)
        for order in range(31)
        for product in (-1, -1, order // 2)
    ]
    schema = "order_id long, product_id long, add_to_cart_order long, reordered long"
    features_df = build_user_features(orders, create_dataframe(spark, rows, schema))
    plan_nodes = get_query_plan(features_df, capsys).split("\n\n")[1:]
    user_shuffles = [
        node for node in plan_nodes if ") Exchange" in node and "user_id" in node
    ]
    assert user_shuffles and not any("product_id" in node for node in user_shuffles)
    assert collect_sorted_tuples(features_df) == [
        (7, 20, 60, 11, 1.0, 3.0, 0.5, None),
        (8, 10, 30, 6, 1.0, 3.0, 0.5, None),
        (9, 1, 3, 2, 1.0, 3.0, 0.0, None),
    ]
