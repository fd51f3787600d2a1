"""Distributed connected components over an edge DataFrame."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cartlight.functions.groups import union_groups
from cartlight.sources.scratch import release_materialized, materialize

EDGES_PER_TASK = 250_000
BATCHES_PER_CHUNK = 256


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return (``node``, ``root``) for each non-root node. A root is its component's smallest node.

    ``edge_list`` has two columns of integer ids. Each task first contracts its local edges into
    stars that point from larger nodes to smaller. In each iteration, a node then keeps only its
    smallest parent, relinks its other parents to that one, and jumps to its grandparent. Pointer
    jumping halves path lengths, so each component becomes a star in a number of iterations
    logarithmic in its size. A star's edges are never collected in one task: minima are aggregated
    map-side, and adaptive query execution splits the join on a skewed parent.
    """
    edge_list = materialize(edge_list)
    n_tasks = math.ceil(edge_list.count() / EDGES_PER_TASK) or 1
    stars = edge_list.coalesce(n_tasks).mapInArrow(
        _contract_local_components, "node bigint, parent bigint"
    )
    edges = materialize(stars.withColumn("moved", lit(True)))
    release_materialized(edge_list)
    while not edges.filter("moved").isEmpty():
        min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
        relinked_edges = (
            edges.join(min_parents, "node")
            .filter("parent != smallest")
            .selectExpr("parent as node", "smallest as parent", "true as moved")
        )
        grandparents = min_parents.toDF("smallest", "grandparent")
        shortcut_edges = min_parents.join(grandparents, "smallest", "left").selectExpr(
            "node",
            "coalesce(grandparent, smallest) as parent",
            "grandparent is not null as moved",
        )
        merged = relinked_edges.union(shortcut_edges).groupBy("node", "parent")
        edges, previous = materialize(merged.agg(F.max("moved").alias("moved"))), edges
        release_materialized(previous)
    return edges.select("node", F.col("parent").alias("root"))


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, BATCHES_PER_CHUNK):
        endpoints = np.array(
            [col.to_numpy() for col in pa.Table.from_batches(chunk)], np.int64
        )
        nodes, node_idx = np.unique(endpoints, return_inverse=True)
        parents = nodes[union_groups(np.arange(len(nodes)), *node_idx.reshape(2, -1))]
        yield pa.record_batch({"node": nodes, "parent": parents}).filter(
            nodes != parents
        )
