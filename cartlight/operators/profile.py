"""Profiling metrics for exploratory analysis of the raw tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    create_map,
    desc,
    explode,
    expr,
    inline,
    isnan,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, FloatType

from cartlight.functions.columns import finite, ratio, total
from cartlight.operators.features import orders_per_user
from cartlight.operators.ordering import aggregate_top_n, with_position
from cartlight.operators.purchases import select_order_users

# Minimum orders or products per user, or purchases per product, to count as frequent.
FREQUENT = 5
# Best sellers are the top 1 / TOP_PART of the products sold.
TOP_PART = 10


def profile_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's null count and share, including NaN, in one pass per table."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        map_args = []
        for field in df.schema:
            is_missing = isnull(field.name)
            if isinstance(field.dataType, DoubleType | FloatType):
                is_missing |= isnan(field.name)
            map_args += [lit(field.name), count_if(is_missing)]
        counts = df.agg(
            count("*").alias("n_rows"), create_map(*map_args).alias("nulls")
        )
        return counts.select(
            "n_rows", explode("nulls").alias("column_name", "n_nulls")
        ).select(
            lit(name).alias("table_name"),
            "column_name",
            "n_rows",
            lit(len(df.columns)).cast("long").alias("n_columns"),
            "n_nulls",
            ratio("n_nulls", "n_rows").alias("null_share"),
        )

    return reduce(
        DataFrame.union, (profile_table(name, df) for name, df in tables.items())
    )


def volumes(
    users: DataFrame, timings: DataFrame, sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row with table sizes, derived from summaries, and user-product matrix density."""
    sizes = {
        "n_orders": timings.agg(total("times")).scalar(),
        "n_products": row_count(products),
        "n_lines": sales.agg(total("purchases")).scalar(),
    }
    density = ratio("n_lines", col("n_users").cast("double") * col("n_products"))
    counts = users.agg(count("*").alias("n_users")).withColumns(sizes)
    return counts.withColumns({"density": density, "sparsity": 1 - density})


def row_count(df: DataFrame) -> Column:
    """Return the row count of ``df`` as a scalar subquery."""
    return df.agg(count("*")).scalar()


def count_order_timings(orders: DataFrame) -> DataFrame:
    """Count orders (``times``) by weekday, hour and finite order gap (``value``)."""
    gap = finite("days_since_prior_order").alias("value")
    return orders.groupBy("order_dow", "order_hour_of_day", gap).agg(
        count("*").alias("times")
    )


def count_orders_by(timings: DataFrame, column: str) -> DataFrame:
    """Roll up ``count_order_timings`` output to ``n_orders`` per non-null value of ``column``."""
    return (
        timings.filter(isnotnull(column))
        .groupBy(column)
        .agg(total("times").alias("n_orders"))
    )


def count_orders_per_user(orders: DataFrame) -> DataFrame:
    """Return each user's order count as ``value``."""
    return orders_per_user(orders).withColumnRenamed("n_orders", "value")


def order_gaps(orders: DataFrame) -> DataFrame:
    """Return the days since the prior order as ``value``, for each order with a finite gap."""
    return orders.select(finite("days_since_prior_order").alias("value")).dropna()


def basket_sizes(lines: DataFrame) -> DataFrame:
    """Return each order's count of lines with a non-null product as ``value``."""
    baskets = lines.filter("order_id is not null").groupBy("order_id")
    return baskets.agg(count("product_id").alias("value"))


def count_lines_per_user(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Count lines with a non-null product as ``value``, for each user with at least one line."""
    baskets = basket_sizes(lines).join(select_order_users(orders), "order_id")
    return baskets.groupBy("user_id").agg(F.sum("value").alias("value"))


def products_per_user(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Count distinct products as ``value``, for each user with at least one line."""
    user_lines = lines.join(select_order_users(orders), "order_id")
    return user_lines.groupBy("user_id").agg(
        count_distinct("product_id").alias("value")
    )


def aggregate_product_sales(lines: DataFrame) -> DataFrame:
    """Count ``purchases`` and ``reorders`` per product_id, including the null ID.

    ``total`` is the number of lines with a non-null ``reordered`` flag.
    """
    return lines.groupBy("product_id").agg(
        count("*").alias("purchases"),
        count("reordered").alias("total"),
        total("reordered").alias("reorders"),
    )


def filter_sold_products(sales: DataFrame) -> DataFrame:
    """Return (product_id, purchases), excluding the null product_id."""
    return sales.filter("product_id is not null").select("product_id", "purchases")


def reorder_rates(sales: DataFrame) -> DataFrame:
    """Compute each product's reorder rate over purchases with a non-null ``reordered`` flag."""
    rate = ratio("reorders", "total").alias("reorder_rate")
    return sales.filter("product_id is not null").select(
        "product_id", "total", "reorders", rate
    )


def rank_by_popularity(sales: DataFrame) -> DataFrame:
    """Rank products by descending purchases, with zero-based ``rank`` and ``cumulative_share``."""
    ranked = with_position(
        filter_sold_products(sales), [desc("purchases"), "product_id"], "purchases"
    )
    share = ratio("running_total", ranked.agg(F.sum("purchases")).scalar())
    return ranked.select(
        "product_id",
        "purchases",
        col("position").alias("rank"),
        share.alias("cumulative_share"),
    )


def concentration(sales: DataFrame) -> DataFrame:
    """Return one row with the best sellers' share of sales and the number of frequent products.

    Uses a histogram of purchase counts to avoid ranking the products. N purchases yield fewer than
    sqrt(2N) + 1 distinct counts, few enough to aggregate in a single array expression.
    """
    histogram = (
        filter_sold_products(sales)
        .groupBy("purchases")
        .agg(count("*").alias("products"))
    )
    top_purchases = expr("""aggregate(
               levels,
               struct(top_products as places, 0L as sold),
               (top, level) -> struct(
                   greatest(top.places - level.products, 0L) as places,
                   top.sold + least(top.places, level.products) * level.purchases as sold),
               top -> top.sold)""")
    frequent_col = f"at_least_{FREQUENT}"
    return (
        histogram.agg(
            total("products").alias("n_products"),
            total(col("purchases") * col("products")).alias("purchases"),
            total(when(col("purchases") >= FREQUENT, col("products"))).alias(
                frequent_col
            ),
            sort_array(collect_list(struct("purchases", "products")), False).alias(
                "levels"
            ),
        )
        .withColumn("top_products", expr(f"n_products div {TOP_PART}"))
        .withColumn("top_purchases", top_purchases)
        .select(
            "n_products",
            "purchases",
            "top_products",
            "top_purchases",
            ratio("top_purchases", "purchases").alias("top_share"),
            frequent_col,
            ratio(frequent_col, "n_products").alias(f"{frequent_col}_share"),
        )
    )


def enrich_products(
    products: DataFrame, aisles: DataFrame, departments: DataFrame
) -> DataFrame:
    """Add aisle and department names, dropping products that are missing from either lookup."""
    enriched = products.join(aisles, "aisle_id").join(departments, "department_id")
    return enriched.select(
        "product_id", "product_name", "aisle_id", "aisle", "department_id", "department"
    )


def best_selling_groups(
    sales: DataFrame, products: DataFrame, group_col: str, n: int
) -> DataFrame:
    """Return (rank, ``group_col``, n_lines) for the top ``n`` aisle or department names."""
    enriched_sales = sales.join(products.filter(isnotnull(group_col)), "product_id")
    line_counts = enriched_sales.groupBy(group_col).agg(
        F.sum("purchases").alias("n_lines")
    )
    return aggregate_top_n(line_counts, "n_lines", group_col, n).select(inline("top"))
