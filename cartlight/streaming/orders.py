"""Tables maintained incrementally from streams of orders and order lines."""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, collect_set, count, expr, size

from cartlight.functions.columns import ratio
from cartlight.operators.features import (
    LINE_MEANS,
    MEANS,
    ORDER_MEANS,
    compute_user_recency,
)
from cartlight.operators.purchases import PAIR
from cartlight.sources.files import exists, publish
from cartlight.sources.keyed_table import KeyedTable
from cartlight.streaming.linking import LINE_KEY, join_lines_to_orders
from cartlight.streaming.upkeep import (
    MAX_FILE_AGE,
    StreamingTableJob,
    deduplicate_stream,
    upsert_streaming_aggregate,
    sum_within_partitions,
)

_SUM_COLUMNS = [
    "purchases",
    *(f"{prefix}_{name}" for name in MEANS.values() for prefix in ("sum", "n")),
]


def maintain_product_popularity(
    lines: DataFrame, out_dir: str, every: str | None = None
) -> StreamingTableJob:
    """Maintain each product's purchase count and reorder rate from a stream of order lines."""
    products = lines.filter("product_id is not null").groupBy("product_id")
    sales = products.agg(
        count("*").alias("purchases"), avg("reordered").alias("reorder_rate")
    )
    return upsert_streaming_aggregate(sales, ["product_id"], out_dir, every)


def maintain_active_users(
    orders: DataFrame, out_dir: str, every: str | None = None
) -> StreamingTableJob:
    """Maintain users' latest order gap and active flag. Late orders never overwrite newer ones."""
    return upsert_streaming_aggregate(
        compute_user_recency(orders), ["user_id"], out_dir, every
    )


def maintain_interaction_counts(
    orders: DataFrame, lines: DataFrame, out_dir: str, every: str | None = None
) -> StreamingTableJob:
    """Maintain user-product purchase counts from orders and lines arriving in any order."""
    schema = (
        "user_id bigint, product_id bigint, purchases bigint, last_loaded_at timestamp"
    )
    aggs = [
        F.sum("purchases").alias("purchases"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    ]
    counts = KeyedTable(orders.sparkSession, f"{out_dir}/table", schema, PAIR, aggs)
    query = join_lines_to_orders(
        orders.select("order_id", "user_id"),
        lines.withColumnRenamed("loaded_at", "last_loaded_at"),
        {"last_loaded_at": "max"},
        lambda purchases, batch_id: counts.upsert(
            purchases.groupBy(*PAIR).agg(*aggs), batch_id
        ),
        out_dir,
        every,
    )
    return StreamingTableJob(query, counts)


def maintain_user_features(
    orders: DataFrame, lines: DataFrame, out_dir: str, every: str | None = None
) -> StreamingTableJob:
    """Maintain the seven user features from orders and lines arriving in any order.

    One query joins lines to orders and publishes each batch under ``purchases``. A second reads
    those batches and keeps per-user sums in state. Streaming does not support exact distinct
    counts, so orders are deduplicated and then counted. Each user's products are collected into a
    set, bounded by the catalogue size, which avoids a state row per user-product pair.
    """
    spark = orders.sparkSession
    purchases_dir = f"{out_dir}/purchases"

    def build_mean_terms(columns: dict[str, str], weight: str) -> dict[str, Column]:
        sums = {
            f"sum_{name}": f"double({name}) * {weight}" for name in columns.values()
        }
        counts = {
            f"n_{name}": f"if({name} is null, 0, {weight})" for name in columns.values()
        }
        return {name: expr(term) for name, term in (sums | counts).items()}

    def write_batch(purchases: DataFrame, batch_id: int) -> None:
        staging_path = f"{out_dir}/draft-{uuid.uuid4().hex}"
        path = f"{purchases_dir}/{batch_id}"
        if not exists(spark, path):
            # Write the many user-product rows separately so they can omit the order-level columns.
            _sum_by_order(purchases.withColumns(order_terms)).write.parquet(
                staging_path
            )
            purchases.select(*PAIR).write.parquet(staging_path, "append")
            publish(spark, staging_path, path)

    line_terms = build_mean_terms(LINE_MEANS, "1L")
    order_terms = build_mean_terms(ORDER_MEANS, "purchases")
    join_query = join_lines_to_orders(
        orders.select("order_id", "user_id", *ORDER_MEANS.values()),
        lines.withColumns(line_terms),
        dict.fromkeys(line_terms, "sum"),
        write_batch,
        f"{out_dir}/linking",
        every,
    )
    if not every:
        join_query.awaitTermination()

    bigint_columns = [
        "user_id",
        *LINE_KEY,
        "purchases",
        *(f"n_{name}" for name in MEANS.values()),
    ]
    schema = [f"{name} bigint" for name in bigint_columns]
    schema += [f"sum_{name} double" for name in MEANS.values()]
    reader = spark.readStream.schema(", ".join(schema)).option(
        "maxFileAge", MAX_FILE_AGE
    )
    features = _aggregate_user_features(reader.parquet(f"{purchases_dir}/*"))
    return replace(
        upsert_streaming_aggregate(features, ["user_id"], out_dir, every),
        feeder=join_query,
    )


def _sum_by_order(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("user_id", "order_id").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )


def _aggregate_user_features(purchases: DataFrame) -> DataFrame:
    orders = purchases.filter("order_id is not null")
    distinct_orders = deduplicate_stream(
        orders.select("user_id", "order_id")
    ).selectExpr("user_id", "1L n_orders")
    pairs = sum_within_partitions(
        purchases.filter("product_id is not null").select(*PAIR), PAIR
    )
    # Spark sorts all rows for collect_set. Packing the terms into one array keeps pair rows narrow.
    terms = orders.select("user_id", array(*_SUM_COLUMNS).alias("terms"))

    def sum_term(name: str) -> Column:
        return F.sum(
            col("terms")[_SUM_COLUMNS.index(name)].cast(purchases.schema[name].dataType)
        )

    combined = terms.unionByName(pairs, True).unionByName(distinct_orders, True)
    return combined.groupBy("user_id").agg(
        F.sum("n_orders").alias("n_orders"),
        sum_term("purchases").alias("n_items"),
        size(collect_set("product_id")).cast("bigint").alias("n_unique_items"),
        *(
            ratio(sum_term(f"sum_{column}"), sum_term(f"n_{column}")).alias(name)
            for name, column in MEANS.items()
        ),
    )
