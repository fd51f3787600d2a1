"""Tests for sketch error bounds and edge cases in exact summary statistics."""

from collections import Counter

import numpy as np
import pytest

from cartlight.operators.distributions import describe, describe_counts, histogram
from cartlight.plans import estimates
from tests.support import create_dataframe, sql, collect_sorted_tuples, write_tables


@pytest.fixture(params=["medium", "odd", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def values(spark, numbers):
    return create_dataframe(spark, [(number,) for number in numbers], "value double")


def assert_best_sellers(spark, folder):
    sales = Counter(
        row["product_id"] for row in sql(folder, "SELECT product_id FROM prior_lines")
    )
    del sales[None]
    rows = collect_sorted_tuples(estimates.approx_best_sellers(spark, folder))
    n = sales.total()
    top_products = {product for _, product, _, _ in rows}
    assert [row[0] for row in rows] == list(range(1, min(50, len(sales)) + 1))
    assert len(top_products) == len(rows)
    assert rows == sorted(rows, key=lambda row: (-row[2], row[1]))
    max_excluded_sales = max(
        (n for product, n in sales.items() if product not in top_products), default=0
    )
    for _, product, estimate, total_lines in rows:
        assert total_lines == n and abs(estimate - sales[product]) <= 0.0005 * n
        assert max_excluded_sales - sales[product] <= 0.001 * n


def test_volume_counts(spark, folder):
    distinct_exprs = {
        "users": "user_id",
        "orders": "order_id",
        "products": "product_id",
    }
    distinct_exprs["pairs"] = "(user_id, product_id)"
    actual = dict(collect_sorted_tuples(estimates.approx_volume_counts(spark, folder)))
    assert set(actual) == set(distinct_exprs)
    for measure, expr in distinct_exprs.items():
        [(exact,)] = collect_sorted_tuples(
            sql(folder, f"SELECT count(DISTINCT {expr}) FROM purchases")
        )
        assert actual[measure] == pytest.approx(exact, rel=0.02)


def test_buyers_per_product(spark, folder):
    query = (
        "SELECT product_id, count(*), count(DISTINCT user_id) FROM purchases GROUP BY 1"
    )
    actual = collect_sorted_tuples(estimates.approx_buyers_per_product(spark, folder))
    exact = sql(folder, query)
    for (*actual_fields, estimate), (*expected_fields, buyers) in zip(
        actual, collect_sorted_tuples(exact), strict=True
    ):
        assert actual_fields == expected_fields and 1 <= estimate <= actual_fields[1]
        assert abs(estimate - buyers) <= max(0.05 * buyers, 2)


def test_quartiles(spark, folder):
    measures = {
        "orders_per_user": "count(*) FROM shop_orders WHERE user_id NOTNULL GROUP BY user_id",
        "basket_size": (
            "count(product_id) FROM prior_lines WHERE order_id NOTNULL GROUP BY order_id"
        ),
        "order_gap": "days_since_prior_order AS gap FROM shop_orders WHERE isfinite(gap)",
    }
    actual = collect_sorted_tuples(estimates.approx_profile_quartiles(spark, folder))
    assert [row[:2] for row in actual] == [
        (m, p) for m in sorted(measures) for p in (25, 50, 75)
    ]
    for measure, percentile, n, estimate in actual:
        exact = np.ravel(
            collect_sorted_tuples(sql(folder, f"SELECT {measures[measure]}"))
        )
        assert n == len(exact) and (estimate in exact if n else estimate is None)
        if n:
            assert 100 * np.mean(exact < estimate) - 1 <= percentile
            assert 100 * np.mean(exact <= estimate) + 1 >= percentile


def test_best_sellers(spark, folder):
    assert_best_sellers(spark, folder)


def test_best_sellers_with_uniform_sales(spark, tmp_path):
    lines = [(1, product) for product in range(60_000)]
    assert_best_sellers(spark, write_tables(tmp_path, {"prior_lines": lines}))


@pytest.mark.parametrize("summarise", [describe, describe_counts])
def test_summaries_interpolate_quartiles_and_need_two_values_for_stddev(
    spark, summarise, configured
):
    numbers = [1.0, 1.0, 2.0, 4.0, 8.0, 1e9]
    expected = (6, np.mean(numbers), np.std(numbers, ddof=1), 1, 1.25, 3, 7, 1e9)
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert collect_sorted_tuples(summarise(values(spark, [*numbers, None]))) == [
            pytest.approx(expected)
        ]
    assert collect_sorted_tuples(summarise(values(spark, [3.0]))) == [
        (1, 3, None, 3, 3, 3, 3, 3)
    ]


def test_histogram_bin_edges(spark):
    bins = collect_sorted_tuples(histogram(values(spark, [0.0, 1.0, 1.0, 4.0]), 4))
    assert bins == [(0, 0, 1, 1), (1, 1, 2, 2), (2, 2, 3, 0), (3, 3, 4, 1)]
    assert collect_sorted_tuples(histogram(values(spark, [3.0, 3.0]), 2)) == [
        (0, 2.5, 3, 0),
        (1, 3, 3.5, 2),
    ]


def test_sketch_merge_handles_empty_partitions(spark, odd, configured):
    expected = collect_sorted_tuples(estimates.approx_best_sellers(spark, odd, 3))
    with configured({"spark.sql.adaptive.enabled": "false"}):
        assert (
            collect_sorted_tuples(estimates.approx_best_sellers(spark, odd, 3))
            == expected
        )
