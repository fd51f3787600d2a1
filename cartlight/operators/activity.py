"""Minimum-activity filters on (user_id, product_id, purchases)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    when,
    xxhash64,
)

from cartlight.functions.arrow import to_lists
from cartlight.functions.columns import ratio, total
from cartlight.operators.components import connected_components
from cartlight.operators.ordering import with_position
from cartlight.operators.purchases import (
    ID_COLUMNS,
    PAIR,
    SIDED_ID,
    explode_sides,
    select_side,
    sum_purchases_by_id,
    with_totals,
)
from cartlight.operators.sharding import MAX_BROADCAST_KEYS
from cartlight.sources.scratch import release_materialized, materialize

PAIRS_PER_PEELING_TASK = 250_000
# An id has low support if its total minus its largest pair is below this multiple of the minimum.
LOW_SUPPORT_THRESHOLD = 2


def filter_active_pairs(counts: DataFrame, min_user: int, min_item: int) -> DataFrame:
    """Keep pairs whose user and product meet their thresholds, based on unfiltered totals."""
    if max(min_user, min_item) <= 1:
        return counts
    threshold = when(col("side") == "user", min_user).otherwise(min_item)
    inactive = materialize(sum_purchases_by_id(counts).filter(col("total") < threshold))
    can_broadcast = inactive.count() <= MAX_BROADCAST_KEYS
    return _exclude_ids(counts, broadcast(inactive) if can_broadcast else inactive)


def shape_by_threshold(counts: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Summarize the matrix left by ``filter_active_pairs`` for each pair of ``thresholds``.

    Each total is bucketed to the highest threshold it meets and ids are aggregated per bucket,
    so the pairs are scanned once rather than once per combination.
    """
    levels = sorted(set(thresholds), reverse=True)

    def bucketize(column: str) -> Column:
        return coalesce(*(when(col(column) >= level, level) for level in levels))

    bucketed = with_totals(counts).withColumns(
        {
            "user_level": bucketize("user_purchases"),
            "item_level": bucketize("product_purchases"),
        }
    )
    combinations = ", ".join(
        f"({user}L, {item}L)" for user in levels for item in levels
    )
    grid = f"inline(array({combinations})) as (min_user, min_item)"
    active_ids = (
        explode_sides(bucketed, "user_level", "item_level", "purchases")
        .groupBy("side", "original_id", "user_level", "item_level")
        .agg(count("*").alias("cells"), F.sum("purchases").alias("purchases"))
        .selectExpr("*", grid)
        .filter("user_level >= min_user and item_level >= min_item")
        .groupBy("min_user", "min_item", "side", "original_id")
        .agg(F.sum("cells").alias("cells"), F.sum("purchases").alias("purchases"))
    )
    all_combinations = counts.sparkSession.range(1, numPartitions=1).selectExpr(grid)
    is_user = col("side") == "user"
    return (
        active_ids.unionByName(all_combinations, allowMissingColumns=True)
        .groupBy("min_user", "min_item")
        .agg(
            count_if(is_user).alias("n_users"),
            count_if(~is_user).alias("n_items"),
            total(when(is_user, col("cells"))).alias("n_cells"),
            total(when(is_user, col("purchases"))).alias("purchases"),
        )
        .withColumn(
            "density", ratio("n_cells", col("n_users").cast("double") * col("n_items"))
        )
    )


def filter_k_core(counts: DataFrame, minimum: int) -> DataFrame:
    """Return the largest set of pairs where each user and product has >= ``minimum`` purchases.

    The pairs are materialized once, and only the per-id totals are updated: each iteration
    finds the ids to remove and subtracts their purchases from their neighbors' totals.
    """
    counts = materialize(counts)
    by_id = explode_sides(counts, "purchases").groupBy(*SIDED_ID)
    totals = by_id.agg(
        F.sum("purchases").alias("total"), F.max("purchases").alias("heaviest")
    )
    totals = materialize(totals)
    while not totals.filter(col("total") < minimum).isEmpty():
        removed_ids = _doomed_ids(counts, totals, minimum)
        user_pairs = counts.join(
            select_side(removed_ids, "user"), "user_id", "left_semi"
        )
        item_pairs = counts.join(
            select_side(removed_ids, "item"), "product_id", "left_semi"
        )
        deltas = explode_sides(
            user_pairs.unionByName(item_pairs), "-purchases as total"
        )
        updated = (
            totals.unionByName(deltas, allowMissingColumns=True)
            .groupBy(*SIDED_ID)
            .agg(F.sum("total").alias("total"), F.max("heaviest").alias("heaviest"))
            .filter("heaviest is not null")
        )
        totals, previous = (
            materialize(updated.join(removed_ids, SIDED_ID, "left_anti")),
            totals,
        )
        release_materialized(previous, removed_ids)
    users, items = (select_side(totals, side) for side in ID_COLUMNS)
    core_pairs = counts.join(users, "user_id", "left_semi").join(
        items, "product_id", "left_semi"
    )
    return core_pairs.select(*counts.columns)


def _doomed_ids(counts: DataFrame, totals: DataFrame, minimum: int) -> DataFrame:
    """Return ids below ``minimum``, plus ids that drop below it through cascading removals.

    Removals cascade through low-support ids, which fall below the minimum after losing a pair or
    two. Pairs between such ids are sorted by connected component and split into tasks, so one task
    can follow a whole cascade regardless of table size. Oversized components are split by user.
    """
    low_support = totals.filter(
        col("total") - col("heaviest") < LOW_SUPPORT_THRESHOLD * minimum
    )
    pairs = materialize(with_totals(counts, low_support.drop("heaviest")))
    # A hash collision is harmless: it only merges two components.
    user, item = (
        xxhash64(lit(side), key).alias(side) for side, key in ID_COLUMNS.items()
    )
    roots = connected_components(pairs.select(user, item))
    pairs_with_root = pairs.withColumn("node", user).join(roots, "node", "left")
    peeled_ids = (
        with_position(pairs_with_root, [coalesce("root", "node"), *PAIR])
        .groupBy(expr(f"position div {PAIRS_PER_PEELING_TASK}"))
        .applyInArrow(
            lambda tbl: _peel_partition(tbl, minimum), "side string, original_id bigint"
        )
    )
    below_minimum = totals.filter(col("total") < minimum).select(*SIDED_ID)
    removed_ids = materialize(below_minimum.union(peeled_ids).distinct())
    release_materialized(pairs)
    return removed_ids


def _peel_partition(pairs: pa.Table, minimum: int) -> pa.Table:
    """Run k-core peeling on one partition and return the ids that fall below ``minimum``.

    Removals in other partitions can only lower a total further, so there are no false positives.
    """
    users, user_idx = np.unique(pairs["user_id"].to_numpy(), return_inverse=True)
    items, item_idx = np.unique(pairs["product_id"].to_numpy(), return_inverse=True)
    endpoints = np.concatenate([user_idx, item_idx + len(users)])
    totals = np.zeros(len(users) + len(items), np.int64)
    totals[endpoints] = np.concatenate(
        [pairs["user_purchases"], pairs["product_purchases"]]
    )

    edge_order = np.argsort(endpoints)
    neighbors = np.roll(endpoints, len(pairs))
    purchases = np.tile(pairs["purchases"].to_numpy(), 2)
    edges_by_node = to_lists(edge_order, np.bincount(endpoints))

    is_removed = totals < minimum
    frontier = np.flatnonzero(is_removed)
    while len(frontier):
        removed_edges = edges_by_node.take(frontier).flatten().to_numpy()
        np.subtract.at(totals, neighbors[removed_edges], purchases[removed_edges])
        affected = np.unique(neighbors[removed_edges])
        frontier = affected[(totals[affected] < minimum) & ~is_removed[affected]]
        is_removed[frontier] = True
    sides = np.repeat(["user", "item"], [len(users), len(items)])
    return pa.table({"side": sides, "original_id": np.r_[users, items]}).filter(
        is_removed
    )


def _exclude_ids(counts: DataFrame, ids: DataFrame) -> DataFrame:
    return (
        counts.join(select_side(ids, "user"), "user_id", "left_anti")
        .join(select_side(ids, "item"), "product_id", "left_anti")
        .select(*counts.columns)
    )
