"""Consecutive global row indices and running totals, without a single-partition window.

Rows are range-partitioned and sorted, each partition is counted independently, and only the
per-partition totals are collected to compute each partition's offset.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from cartlight.functions.columns import ColumnOrName, long_array
from cartlight.sources.scratch import materialize

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def with_position(
    df: DataFrame, order_by: Sequence[ColumnOrName], running_total_of: str | None = None
) -> DataFrame:
    """Add a 0-based ``position`` ordered by ``order_by``, which must have no ties.

    If ``running_total_of`` names an integer column, also add ``running_total``: its cumulative sum
    up to and including the current row.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .select(
            "*",
            spark_partition_id().alias("_range"),
            monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK).alias("_row"),
        )
    )
    weight = F.sum(running_total_of or lit(0)).alias("weight")
    range_stats = (
        partitioned.groupBy("_range").agg(count("*").alias("rows"), weight).collect()
    )
    new_columns = {"position": sum_preceding_ranges(range_stats, "rows") + col("_row")}
    if running_total_of:
        local_cumsum = F.sum(running_total_of).over(
            Window.partitionBy("_range").orderBy("_row")
        )
        new_columns["running_total"] = (
            sum_preceding_ranges(range_stats, "weight") + local_cumsum
        )
    return partitioned.withColumns(new_columns).drop("_range", "_row")


def with_rank_in_group(
    df: DataFrame, key: str, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add a 1-based ``rank`` within each non-null ``key``. Large groups span multiple tasks."""
    indexed = with_position(df, [key, *order_by])
    group_offsets = materialize(
        indexed.groupBy(key).agg(F.min("position").alias("_start"))
    )
    rank = col("position") - col("_start") + 1
    return indexed.join(group_offsets, key).select(*df.columns, rank.alias("rank"))


def aggregate_top_n(df: DataFrame, score: str, key: str, n: int) -> DataFrame:
    """Return one row with a ``top`` array of (rank, ``key``, ``score``) for the top ``n`` scores.

    Ranks are 1-based, and ties are broken by ascending ``key``.
    """
    top_rows = df.orderBy(desc(score), key).limit(n)
    sorted_entries = f"sort_array(collect_list(struct(-{score}, {key}, {score})))"
    entry = f"struct(at + 1L as rank, entry.{key} as {key}, entry.{score} as {score})"
    return top_rows.agg(
        expr(f"transform({sorted_entries}, (entry, at) -> {entry}) as top")
    )


def sum_preceding_ranges(range_stats: list[Row], measure: str) -> Column:
    """Sum ``measure`` over the ranges before each row's ``_range``, given per-range statistics."""
    by_range = {row["_range"]: row[measure] for row in range_stats}
    range_totals = (
        by_range.get(range_id, 0) for range_id in range(max(by_range, default=0))
    )
    return long_array(accumulate(range_totals, initial=0))[col("_range")]
