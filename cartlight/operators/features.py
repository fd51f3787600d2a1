"""Per-user shopping features and recency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    expr,
    flatten,
    isnull,
    lit,
    max_by,
    size,
    struct,
    when,
)

from cartlight.functions.columns import finite, ratio
from cartlight.operators.purchases import select_order_users
from cartlight.operators.sharding import default_shard, tasks_for_rows

LINE_MEANS = {"reorder_rate": "reordered", "avg_add_to_cart": "add_to_cart_order"}
ORDER_MEANS = {"avg_order_dow": "order_dow", "avg_order_hour": "order_hour_of_day"}
MEANS = LINE_MEANS | ORDER_MEANS
COUNTS = ("n_orders", "n_items", "n_unique_items")
FEATURES = (*COUNTS, *MEANS)

ACTIVE_WITHIN_DAYS = 30
# Users with more orders than this are treated as hot keys and salted across all tasks.
BUSY_ABOVE_ORDERS = 10_000
MAX_BUSY_USERS = 1_024


def build_user_features(
    orders: DataFrame, lines: DataFrame, **conditions: Column
) -> DataFrame:
    """Compute each buyer's ``FEATURES`` and whether each condition holds for all their lines.

    Means weight each purchase equally and ignore nulls. Lines are pre-aggregated to one row per
    order, with a set of products, before the join and the shuffle by user. Only hot users, who are
    salted, have their products shuffled again. The task count is based on the larger table.
    """
    n_tasks = tasks_for_rows(lines.sparkSession, max(lines.count(), orders.count()))
    condition_aggs = [bool_and(name).alias(name) for name in conditions]
    baskets = (
        lines.filter("product_id is not null")
        .withColumns(conditions)
        .repartition(n_tasks, "order_id")
        .groupBy("order_id")
        .agg(
            count("*").alias("n_lines"),
            collect_set("product_id").alias("products"),
            *_partial_mean_aggregates(LINE_MEANS),
            *condition_aggs,
        )
    )
    order_users = (
        select_order_users(orders, *ORDER_MEANS.values())
        .repartition(n_tasks, "order_id")
        .groupBy("order_id", "user_id")
        .agg(count("*").alias("copies"), *_partial_mean_aggregates(ORDER_MEANS))
    )
    weights = dict.fromkeys(LINE_MEANS, "copies") | dict.fromkeys(
        ORDER_MEANS, "n_lines"
    )
    weights = {
        f"{agg}_{name}": weight
        for name, weight in weights.items()
        for agg in ("sum", "n")
    }
    is_hot = col("user_id").isin(_find_hot_users(orders))
    salt = when(is_hot, default_shard("order_id", n_tasks))
    products = array_distinct(flatten(collect_list("products")))
    partial_features = (
        baskets.join(order_users, "order_id")
        .withColumn("part", salt.otherwise(default_shard("user_id", n_tasks)))
        .repartitionById(n_tasks, "part")
        .groupBy("user_id", "part")
        .agg(
            count("*").alias("n_orders"),
            expr("sum(n_lines * copies) as n_items"),
            when(is_hot, 0).otherwise(size(products)).alias("n_unique_items"),
            when(is_hot, products).alias("products"),
            *(
                expr(f"sum({name} * {weight}) as {name}")
                for name, weight in weights.items()
            ),
            *condition_aggs,
        )
    )
    return partial_features.groupBy("user_id").agg(
        F.sum("n_orders").alias("n_orders"),
        F.sum("n_items").alias("n_items"),
        (F.sum("n_unique_items") + size(products)).alias("n_unique_items"),
        *(
            ratio(F.sum(f"sum_{name}"), F.sum(f"n_{name}")).alias(name)
            for name in MEANS
        ),
        *condition_aggs,
    )


def _partial_mean_aggregates(means: dict[str, str]) -> list[Column]:
    sums = [
        expr(f"sum(double({column})) as sum_{name}") for name, column in means.items()
    ]
    return [
        *sums,
        *(count(column).alias(f"n_{name}") for name, column in means.items()),
    ]


def _find_hot_users(orders: DataFrame) -> list[int]:
    """Return the ids of the hot users to salt. This affects partitioning only, not results."""
    hot_users = orders_per_user(orders).filter(col("n_orders") > BUSY_ABOVE_ORDERS)
    return [
        row["user_id"]
        for row in hot_users.orderBy(desc("n_orders")).take(MAX_BUSY_USERS)
    ]


def orders_per_user(orders: DataFrame) -> DataFrame:
    """Return ``n_orders`` per user, including orders that have no lines."""
    return (
        select_order_users(orders).groupBy("user_id").agg(count("*").alias("n_orders"))
    )


def compute_user_recency(
    orders: DataFrame, max_gap_days: float = ACTIVE_WITHIN_DAYS
) -> DataFrame:
    """Compute each user's ``n_orders``, latest known ``last_gap`` and derived ``is_active`` flag.

    Orders are ranked by order number rather than arrival time, so this also works on a stream.
    """
    gap = finite("days_since_prior_order")
    last_gap = max_by(gap, when(gap.isNotNull(), _order_sort_key()))
    return (
        orders.filter("user_id is not null")
        .groupBy("user_id")
        .agg(count("*").alias("n_orders"), last_gap.alias("last_gap"))
        .withColumn("is_active", coalesce(col("last_gap") <= max_gap_days, lit(False)))
    )


def _order_sort_key() -> Column:
    """Return the sort key for a user's orders: order_number with nulls last, then order_id."""
    return struct(
        isnull("order_number").alias("unnumbered"), "order_number", "order_id"
    )
