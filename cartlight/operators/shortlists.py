"""Approximate top-k lists for catalogues too large to score in full for every user.

Users are grouped by embedding into small clusters (``neighbourhood``). Only each centroid is scored
against the full catalogue, and its top products form the candidate shortlist against which the
cluster's users are scored exactly. Exact results for a sample of users determine the shortlist
length needed to reach the target recall. More diverse clusters need longer shortlists.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from cartlight.functions.arrow import to_matrix, to_vectors
from cartlight.functions.columns import seeded_hash
from cartlight.functions.descent import sum_by_key
from cartlight.functions.top_k import create_block_scorer
from cartlight.operators.catalogue import (
    LISTS_SCHEMA,
    Catalogue,
    iter_top_k_lists,
    explode_lists,
    to_item_block,
)
from cartlight.operators.sampling import DEFAULT_SEED
from cartlight.operators.sharding import by_shard, default_shard, task_count
from cartlight.sources.scratch import release_materialized, materialize

DEFAULT_RECALL = 0.98

USERS_PER_CLUSTER = 32
# Users are hash-partitioned into batches of about this size, each clustered independently.
USERS_PER_CLUSTERING_BATCH = 1 << 14
# Recall is a proportion, so its estimation error depends on the sample size, not the table size.
RECALL_SAMPLE_USERS = 512
# The shortlist length starts at k times this factor and is multiplied by it on each retry.
GROWTH_FACTOR = 8

_KMEANS_ITERATIONS = 5


class Shortlists(NamedTuple):
    """Users with their cluster (``neighbourhood``), and ``length`` candidate rows per cluster."""

    users: DataFrame
    products: DataFrame
    length: int


def approximate_top_k(
    catalogue: Catalogue,
    users: DataFrame,
    k: int,
    recall: float = DEFAULT_RECALL,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Approximate ``catalogue.top_k`` at about the target ``recall``. The scores are exact."""
    shortlists = find_shortlists(catalogue, users, k, recall, seed)
    network = catalogue.network
    if not shortlists.length:
        return users.sparkSession.createDataFrame([], LISTS_SCHEMA)

    def score_cluster(cluster_users: pa.Table, candidates: pa.Table) -> pa.Table:
        product_ids, vectors = to_item_block(candidates)
        batches = iter_top_k_lists(
            create_block_scorer(vectors, network), product_ids, cluster_users, k
        )
        return pa.Table.from_batches(batches)

    grouped_users, grouped_candidates = (
        df.repartition(task_count(users.sparkSession), "neighbourhood").groupBy(
            "neighbourhood"
        )
        for df in (
            shortlists.users,
            shortlists.products.join(catalogue.joinable(), "product_id"),
        )
    )
    return grouped_users.cogroup(grouped_candidates).applyInArrow(
        score_cluster, LISTS_SCHEMA
    )


def find_shortlists(
    catalogue: Catalogue, users: DataFrame, k: int, recall: float, seed: int
) -> Shortlists:
    """Find the smallest shortlists that reach the target ``recall`` on a sample of users."""
    users = users.select(
        "user_id", "embedding", seeded_hash(seed, "audit", "user_id").alias("lot")
    )
    n_shards = math.ceil(users.count() / USERS_PER_CLUSTERING_BATCH) or 1
    schema = "user_id bigint, embedding array<float>, lot bigint, neighbourhood bigint"
    sharded = by_shard(
        users.withColumn("shard", default_shard("user_id", n_shards)), n_shards
    )
    clusters = materialize(sharded.applyInArrow(_cluster_users, schema))
    users = clusters.filter("user_id is not null")
    centroids = clusters.filter("user_id is null").selectExpr(
        "neighbourhood as user_id", "embedding"
    )

    sample = users.orderBy("lot", "user_id").limit(RECALL_SAMPLE_USERS)
    exact = explode_lists(catalogue.top_k(sample, k)).join(broadcast(sample), "user_id")
    exact = materialize(exact.select("neighbourhood", "product_id"))
    required_hits = math.ceil(recall * exact.count())
    n_candidates = k * GROWTH_FACTOR
    while True:
        ranked = explode_lists(catalogue.top_k(centroids, n_candidates))
        ranked = materialize(
            ranked.selectExpr("user_id as neighbourhood", "product_id", "rank")
        )
        hit_ranks = (
            ranked.join(broadcast(exact), exact.columns)
            .select("rank")
            .toArrow()["rank"]
        )
        if len(hit_ranks) >= required_hits or n_candidates >= catalogue.size:
            length = int(np.sort(hit_ranks)[:required_hits].max(initial=0))
            return Shortlists(users, ranked.filter(col("rank") <= length), length)
        release_materialized(ranked)
        n_candidates *= GROWTH_FACTOR


def _cluster_users(users: pa.Table) -> pa.Table:
    """Assign users to clusters with k-means, and append the centroids as rows with null user_id."""
    users = users.drop_columns("shard").sort_by(
        [("lot", "descending"), ("user_id", "ascending")]
    )
    points = to_matrix(users["embedding"])
    centroids = points[: math.ceil(len(points) / USERS_PER_CLUSTER)]
    for _ in range(_KMEANS_ITERATIONS):
        nearest = (
            (centroids * centroids).sum(axis=1) - 2 * points @ centroids.T
        ).argmin(axis=1)
        _, first_indices, labels, sizes = np.unique(nearest, True, True, True)
        centroids = sum_by_key(labels, points)[1] / sizes[:, None]
    cluster_ids = users["user_id"].take(first_indices)
    centroid_rows = pa.table(
        {"embedding": to_vectors(centroids), "neighbourhood": cluster_ids}
    )
    clustered_users = users.append_column("neighbourhood", cluster_ids.take(labels))
    return pa.concat_tables(
        [clustered_users, centroid_rows], promote_options="permissive"
    )
