"""Test that partition counts scale with row counts when sorting and grouping narrow rows."""

import re

import pytest

from cartlight.operators import activity, features, negatives, purchases, sharding
from tests.support import collect_sorted_tuples
from tests.test_scale import NO_BROADCASTS, get_query_plan


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_TASK", 100)


@pytest.fixture
def history(spark):
    """Return orders and lines for 100 users, each with two orders of products 0 to 4."""
    orders_df = spark.range(200).selectExpr("id as order_id", "id % 100 as user_id")
    return orders_df, spark.range(1_000).selectExpr(
        "id div 5 as order_id", "id % 5 as product_id"
    )


def get_planned_partition_counts(df, capsys):
    """Return the explicit repartition counts in the physical plan of ``df``."""
    df.explain()
    return {
        int(n)
        for n in re.findall(r"(\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)
    }


def test_purchase_pair_partitions_scale_with_line_count(history, capsys):
    pairs_df = purchases.distinct_purchase_pairs(*history)
    assert get_planned_partition_counts(pairs_df, capsys) == {10}
    assert collect_sorted_tuples(pairs_df) == [
        (user, product) for user in range(100) for product in range(5)
    ]


def test_negative_sampling_partitions_scale_with_sample_count(
    spark, capsys, monkeypatch
):
    positives_df = spark.range(200).selectExpr(
        "id div 4 as user_id", "id % 30 as item_idx"
    )
    samples_df = negatives.sample_negatives(positives_df, "user_id", 30, per_positive=3)
    assert get_planned_partition_counts(samples_df, capsys) == {10}
    monkeypatch.setattr(sharding, "ROWS_PER_TASK", 1_000)
    baseline_df = negatives.sample_negatives(
        positives_df, "user_id", 30, per_positive=3
    )
    assert not get_planned_partition_counts(
        baseline_df, capsys
    ) and collect_sorted_tuples(samples_df) == collect_sorted_tuples(baseline_df)


def test_counts_are_repartitioned_once_and_filtered_by_broadcast_join(
    history, capsys, configured
):
    orders_df, lines_df = history
    counts_df = purchases.count_purchases(orders_df.filter("order_id > 0"), lines_df)
    with configured(NO_BROADCASTS):
        active_df = activity.filter_active_pairs(counts_df, min_user=6, min_item=6)
        assert get_planned_partition_counts(active_df, capsys) == {10}
        assert get_query_plan(active_df, capsys).count(") BroadcastHashJoin") == 2
    assert collect_sorted_tuples(active_df) == [
        (user, product, 2) for user in range(1, 100) for product in range(5)
    ]


def test_feature_partitions_scale_with_orders_when_orders_outnumber_lines(
    history, capsys
):
    orders_df, lines_df = history
    orders_df = orders_df.selectExpr(
        "*", "explode(sequence(1, 5)) as order_dow", "9 order_hour_of_day"
    )
    lines_df = lines_df.filter("order_id = 7").selectExpr(
        "*", "1 as reordered", "2 as add_to_cart_order"
    )
    features_df = features.build_user_features(orders_df, lines_df)
    assert get_planned_partition_counts(features_df, capsys) == {10}
    assert collect_sorted_tuples(features_df) == [(7, 1, 25, 5, 1.0, 2.0, 3.0, 9.0)]
