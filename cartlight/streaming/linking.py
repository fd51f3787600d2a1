"""Streaming join of order lines to orders, regardless of which arrives first."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from cartlight.operators.lookup import prune_by_key_ranges
from cartlight.sources.keyed_table import AppendOnlyTable, KeyedTable
from cartlight.sources.scratch import release_materialized, materialize
from cartlight.streaming import upkeep

LINE_KEY = ["order_id", "product_id"]


def join_lines_to_orders(
    orders: DataFrame,
    lines: DataFrame,
    measures: Mapping[str, str],
    write_batch: Callable[[DataFrame, int], object],
    out_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Join lines to their orders and pass each micro-batch's new matches to ``write_batch``.

    Unmatched lines are buffered and aggregated by order and product: ``purchases`` counts them, and
    ``measures`` maps each additional column to its aggregate, 'sum' or 'max'. ``write_batch`` must
    be idempotent, ignoring batch IDs that it has already processed.

    A stream-stream join without a watermark would keep every line in state indefinitely. Instead,
    orders are stored in the ``owners`` table, and the ``waiting`` table holds only lines whose
    order has not arrived. Both are sorted by ``order_id`` and only appended to, and each batch
    reads just the key ranges that cover its orders.
    """
    spark = orders.sparkSession
    lines = lines.dropna(subset=LINE_KEY).selectExpr(
        *LINE_KEY, "1L as purchases", *measures
    )
    aggs = [
        expr(f"{agg_func}({name}) as {name}") for name, agg_func in measures.items()
    ]
    aggs.insert(0, F.sum("purchases").alias("purchases"))
    order_table = AppendOnlyTable(
        spark, f"{out_dir}/owners", orders.schema, ["order_id"]
    )
    schema = lines.schema.toNullable()
    pending = KeyedTable(
        spark, f"{out_dir}/waiting", schema, LINE_KEY, aggs, keep="purchases != 0"
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_orders = batch_df.filter("product_id is null").select(orders.columns)
        order_table.upsert(new_orders.sort("order_id"), batch_id)
        resolved = prune_by_key_ranges(pending.read(), new_orders, "order_id").join(
            new_orders, "order_id"
        )
        # Avoid aggregating before the join so that AQE can split a skewed order's partition.
        new_lines = batch_df.filter("product_id is not null")
        known_orders = prune_by_key_ranges(
            order_table.read(), new_lines, "order_id"
        ).withColumn("change", lit(0))
        enriched = new_lines.select(lines.columns).join(
            known_orders, "order_id", "left"
        )
        joined = enriched.fillna(1, "change").unionByName(
            resolved.withColumn("change", lit(-1))
        )
        joined = materialize(joined)
        write_batch(joined.filter("user_id is not null").drop("change"), batch_id)
        # Update the buffer last so that a replay of this batch sees the same pending lines.
        changes = joined.filter("change != 0").withColumn(
            "purchases", expr("purchases * change")
        )
        pending.upsert(changes.groupBy(*LINE_KEY).agg(*aggs).sort("order_id"), batch_id)
        release_materialized(joined)

    events = orders.unionByName(lines, allowMissingColumns=True)
    return upkeep.start(events, apply_batch, out_dir, every)
