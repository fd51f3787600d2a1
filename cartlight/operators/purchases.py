"""Derive user-product purchases from order lines.

A *purchase* is a line with a non-null product that matches an order with a non-null user. Duplicate
lines count separately. A *side* is the entity type of an ID: 'user' or 'item' (product).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from cartlight.operators.sharding import repartition_by_row_count
from cartlight.sources.scratch import materialize

PAIR = ["user_id", "product_id"]
SIDED_ID = ["side", "original_id"]
ID_COLUMNS = {"user": "user_id", "item": "product_id"}


def select_order_users(orders: DataFrame, *columns: str) -> DataFrame:
    """Select order_id, user_id and ``columns`` from orders with a non-null user."""
    return orders.filter("user_id is not null").select("order_id", "user_id", *columns)


def join_purchases(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Join lines to orders, returning the line's columns and user_id for each purchase."""
    return lines.filter("product_id is not null").join(
        select_order_users(orders), "order_id"
    )


def distinct_purchase_pairs(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """The distinct (user_id, product_id) of all purchases."""
    return _repartition_by_pair(orders, lines).distinct()


def count_purchases(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Count ``purchases`` per (user_id, product_id) pair."""
    return (
        _repartition_by_pair(orders, lines)
        .groupBy(*PAIR)
        .agg(count("*").alias("purchases"))
    )


def _repartition_by_pair(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each purchase's (user_id, product_id), repartitioned by pair for large inputs.

    A pair's purchases are spread across orders, so map-side aggregation would combine few rows.
    """
    return repartition_by_row_count(
        join_purchases(orders, lines).select(*PAIR), lines.count(), *PAIR
    )


def explode_sides(pairs: DataFrame, *columns: str) -> DataFrame:
    """Unpivot each pair into two (side, original_id) rows, so both sides share one shuffle."""
    return pairs.selectExpr(
        "stack(2, 'user', user_id, 'item', product_id) as (side, original_id)", *columns
    )


def select_side(df: DataFrame, side: str) -> DataFrame:
    """Filter to ``side`` and rename original_id back to user_id or product_id."""
    filtered = df.filter(col("side") == side).drop("side")
    return filtered.withColumnRenamed("original_id", ID_COLUMNS[side])


def union_sides(users: DataFrame, items: DataFrame) -> DataFrame:
    """Union tables keyed by user_id and by product_id into one keyed by (side, original_id)."""

    def with_side(df: DataFrame, side: str) -> DataFrame:
        key = ID_COLUMNS[side]
        value_cols = [name for name in df.columns if name != key]
        return df.select(
            lit(side).alias("side"), col(key).alias("original_id"), *value_cols
        )

    return with_side(users, "user").unionByName(with_side(items, "item"))


def sum_purchases_by_id(counts: DataFrame) -> DataFrame:
    """Compute ``total`` purchases for every user and every product in ``counts``."""
    grouped = explode_sides(counts, "purchases").groupBy(*SIDED_ID)
    return grouped.agg(F.sum("purchases").alias("total"))


def with_totals(counts: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Add ``user_purchases`` and ``product_purchases`` to each pair in ``counts``.

    The totals are materialized first, because Spark's skew join optimization does not apply to a
    join that reads directly from an aggregation.
    """
    totals = materialize(sum_purchases_by_id(counts)) if totals is None else totals
    user_totals = select_side(totals, "user").withColumnRenamed(
        "total", "user_purchases"
    )
    item_totals = select_side(totals, "item").withColumnRenamed(
        "total", "product_purchases"
    )
    joined = counts.join(user_totals, "user_id").join(item_totals, "product_id")
    return joined.select(*counts.columns, "user_purchases", "product_purchases")
