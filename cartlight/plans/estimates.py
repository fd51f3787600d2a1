"""Sketch-based estimates that avoid the shuffle cost of exact counts and quantiles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    xxhash64,
)

from cartlight.operators import profile
from cartlight.operators.ordering import aggregate_top_n
from cartlight.operators.purchases import PAIR, join_purchases
from cartlight.operators.requests import MAX_K
from cartlight.sources.scratch import materialize
from cartlight.sources.tables import Tables

# A HyperLogLog sketch with 2**bits buckets has a standard error of 1.04 / sqrt(2**bits).
VOLUME_SKETCH_BITS = 16
BUYER_SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# A product's count error is at most the total line count / TRACKED_PRODUCTS.
TRACKED_PRODUCTS = 4_000
BATCHES_PER_MERGE = 32
# Partition sketches are first merged into this many groups, so no single task merges them all.
SKETCH_GROUPS = 512

PERCENTILES = (25, 50, 75)


def approx_volume_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct users, orders, products and pairs across all purchases in one pass."""
    tables = Tables(spark, data_dir)
    measures = {
        "users": "user_id",
        "orders": "order_id",
        "products": "product_id",
        "pairs": xxhash64(*PAIR),
    }
    sketches = _group_by_partition_bucket(
        join_purchases(tables["shop_orders"], tables.all_lines())
    ).agg(
        *(
            hll_sketch_agg(key, VOLUME_SKETCH_BITS).alias(name)
            for name, key in measures.items()
        )
    )
    estimates = sketches.agg(
        *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in measures)
    )
    return estimates.unpivot([], list(measures), "measure", "estimate")


def approx_buyers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's distinct buyers. Even a hot key shuffles only one sketch per task."""
    tables = Tables(spark, data_dir)
    count = F.count("*")
    estimate = hll_sketch_estimate(hll_sketch_agg("user_id", BUYER_SKETCH_BITS))
    buyers = least(greatest(estimate, lit(1)), count)
    purchases = join_purchases(tables["shop_orders"], tables.all_lines())
    return purchases.groupBy("product_id").agg(
        count.alias("purchases"), buyers.alias("buyers")
    )


def approx_profile_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of orders per user, basket size and days between orders."""
    tables = Tables(spark, data_dir)
    measures = {
        "orders_per_user": profile.count_orders_per_user(tables["shop_orders"]),
        "basket_size": profile.basket_sizes(tables["prior_lines"]),
        "order_gap": profile.order_gaps(tables["shop_orders"]),
    }
    probabilities = [percent / 100 for percent in PERCENTILES]
    quartiles = percentile_approx(
        col("value").cast("double"), probabilities, QUANTILE_ACCURACY
    )
    quartile_structs = [
        struct(
            lit(percent).cast("long").alias("percent"),
            F.count("*").alias("n"),
            quartiles[index].alias("estimate"),
        )
        for index, percent in enumerate(PERCENTILES)
    ]
    summaries = (
        df.agg(lit(name).alias("measure"), array(*quartile_structs).alias("rows"))
        for name, df in measures.items()
    )
    return reduce(DataFrame.union, summaries).select("measure", inline("rows"))


def approx_best_sellers(
    spark: SparkSession, data_dir: str, n: int = MAX_K
) -> DataFrame:
    """Estimate the best sellers in one pass, with a summary size independent of catalogue size.

    Each task builds a Misra-Gries summary of its lines, and the counts are summed per product.
    Zero-count products are retained, so ``n`` rows are returned even when sales are uniform.
    """
    lines = Tables(spark, data_dir)["prior_lines"].select("product_id").dropna()
    summarize_partition = partial(
        _summarize_frequent_products, max(n, TRACKED_PRODUCTS)
    )
    summaries = lines.mapInArrow(
        summarize_partition, "product_id bigint, estimate bigint"
    )
    counts = summaries.groupBy("product_id").agg(F.sum("estimate").alias("estimate"))
    counts = materialize(counts)
    estimates = counts.dropna().withColumn("estimate", greatest("estimate", lit(1)))
    total_lines = counts.agg(F.sum("estimate")).scalar().alias("total_lines")
    return aggregate_top_n(estimates, "estimate", "product_id", n).select(
        inline("top"), total_lines
    )


def _summarize_frequent_products(
    tracked: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield Misra-Gries counts for up to ``tracked`` products, and the remainder under a null ID."""
    products = np.empty(0, np.int64)
    counts = np.empty(0, np.int64)
    n_lines = 0
    for chunk in batched(batches, BATCHES_PER_MERGE):
        chunk_ids = np.concatenate([batch["product_id"] for batch in chunk])
        n_lines += len(chunk_ids)
        products, inverse = np.unique(np.r_[products, chunk_ids], return_inverse=True)
        counts = np.bincount(inverse, np.r_[counts, np.ones(len(chunk_ids))]).astype(
            np.int64
        )
        top_idx, evicted_idx = np.split(np.argsort(-counts, kind="stable"), [tracked])
        products = products[top_idx]
        counts = counts[top_idx] - counts[evicted_idx].max(initial=0)
    estimates = np.r_[counts, n_lines - counts.sum()]
    ids = pa.array([*products.tolist(), None], pa.int64())
    yield pa.record_batch({"product_id": ids, "estimate": estimates})


def _group_by_partition_bucket(df: DataFrame) -> GroupedData:
    return df.withColumn("group", spark_partition_id() % SKETCH_GROUPS).groupBy("group")
