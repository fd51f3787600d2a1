"""Top-k recommendations over a full catalogue, without a user-product cross join.

Each task scores a block of users against a block of items and emits k entries per user. A catalogue
that fits in one block is broadcast. A larger one is partitioned into blocks, and each user's
per-block lists are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    flatten,
    sort_array,
)

from cartlight.functions.arrow import to_lists, to_matrix
from cartlight.functions.network import Network
from cartlight.functions.top_k import BlockScorer, create_block_scorer
from cartlight.operators.sharding import (
    by_shard,
    default_shard,
    repartition_evenly,
    task_count,
)

# A block of 64-dimensional float embeddings takes 32 MB.
ITEMS_PER_BLOCK = 1 << 17
USERS_PER_BLOCK = 1 << 14

LISTS_SCHEMA = "user_id bigint, product_ids array<bigint>, scores array<double>"

_MAX_SCORES_PER_BATCH = 1 << 21
_EMPTY_LISTS = pa.schema(
    {
        "user_id": pa.int64(),
        "product_ids": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
    }
).empty_table()


class Catalogue:
    """Product embeddings, scored by a network's logit or by dot product if no network is given."""

    def __init__(self, items: DataFrame, network: Network | None = None):
        self.items = items.select("product_id", "embedding")
        self.network = network
        self.size = items.count()
        self._blocks = math.ceil(self.size / ITEMS_PER_BLOCK)

    def joinable(self) -> DataFrame:
        """Return the embeddings, with a broadcast hint if they fit in one block."""
        return broadcast(self.items) if self._blocks == 1 else self.items

    def top_k(
        self, users: DataFrame, k: int, seen: DataFrame | None = None
    ) -> DataFrame:
        """Return (user_id, product_ids, scores), ranked by descending score, then by product_id.

        ``users`` has user_id and embedding. The distinct (user_id, product_id) pairs in ``seen``
        are excluded during scoring, so a list is shorter than ``k`` only if too few products remain.
        """
        users = users.select("user_id", "embedding")
        if not self._blocks:
            return users.sparkSession.createDataFrame([], LISTS_SCHEMA)
        if self._blocks == 1:
            return self._against_broadcast(users, k, seen)
        return self._block_by_block(users, k, seen)

    @cached_property
    def _only_block(self) -> Broadcast:
        return self.items.sparkSession.sparkContext.broadcast(
            to_item_block(self.items.toArrow())
        )

    def _against_broadcast(
        self, users: DataFrame, k: int, seen: DataFrame | None
    ) -> DataFrame:
        broadcast_block = self._only_block
        network = self.network

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            product_ids, vectors = broadcast_block.value
            scorer = create_block_scorer(vectors, network)
            for batch in batches:
                yield from iter_top_k_lists(scorer, product_ids, batch, k)

        if seen is not None:
            users = users.join(
                self._seen_by_block(seen, 1).drop("block"), "user_id", "left"
            )
        return repartition_evenly(users, "user_id").mapInArrow(
            score_batches, LISTS_SCHEMA
        )

    def _block_by_block(
        self, users: DataFrame, k: int, seen: DataFrame | None
    ) -> DataFrame:
        network = self.network
        user_blocks, item_blocks = self._grid(
            users.count(), task_count(users.sparkSession)
        )

        def score_tile(user_rows: pa.Table, item_rows: pa.Table) -> pa.Table:
            if not len(user_rows) or not len(item_rows):
                return _EMPTY_LISTS
            product_ids, vectors = to_item_block(item_rows)
            lists = iter_top_k_lists(
                create_block_scorer(vectors, network), product_ids, user_rows, k
            )
            return pa.Table.from_batches(lists)

        def group_tiles(df: DataFrame) -> GroupedData:
            tile = col("user_block") * item_blocks + col("block")
            return by_shard(df.withColumn("shard", tile), user_blocks * item_blocks)

        users = users.withColumn("user_block", default_shard("user_id", user_blocks))
        users = users.selectExpr(
            "*", f"explode(sequence(0, {item_blocks - 1})) as block"
        )
        if seen is not None:
            users = users.join(
                self._seen_by_block(seen, item_blocks), ["user_id", "block"], "left"
            )
        items = self.items.withColumn("block", default_shard("product_id", item_blocks))
        items = items.selectExpr(
            "*", f"explode(sequence(0, {user_blocks - 1})) as user_block"
        )
        partial = (
            group_tiles(users)
            .cogroup(group_tiles(items))
            .applyInArrow(score_tile, LISTS_SCHEMA)
        )

        entries = expr(
            "zip_with(scores, product_ids, (score, id) -> struct(-score, id, score))"
        )
        top_entries = F.slice(sort_array(flatten(collect_list(entries))), 1, k).alias(
            "best"
        )
        # Spark cannot split a skewed user in a join that reuses a shuffle on user_id alone.
        merged = partial.groupBy("user_id", default_shard("user_id", user_blocks)).agg(
            top_entries
        )
        return merged.selectExpr(
            "user_id", "best.id as product_ids", "best.score as scores"
        )

    def _grid(self, n_users: int, n_tasks: int) -> tuple[int, int]:
        """Return user and item block counts that bound block size and give >= ``n_tasks`` tiles.

        Each side is replicated once per block of the other, which is cheapest with square tiles.
        """
        ideal = min(
            round(math.sqrt(n_tasks * n_users / self.size)),
            math.ceil(n_tasks / self._blocks),
        )
        user_blocks = max(math.ceil(n_users / USERS_PER_BLOCK), ideal, 1)
        return user_blocks, max(self._blocks, math.ceil(n_tasks / user_blocks))

    def _seen_by_block(self, seen: DataFrame, n_blocks: int) -> DataFrame:
        """Collect seen products per user and block, so the block size bounds each list."""
        return (
            seen.join(self.items, "product_id", "left_semi")
            .groupBy("user_id", default_shard("product_id", n_blocks).alias("block"))
            .agg(collect_list("product_id").alias("seen"))
        )


def explode_lists(lists: DataFrame) -> DataFrame:
    """Explode top-k lists into (user_id, rank, product_id, score) rows with 1-based ranks."""
    entries = lists.selectExpr(
        "user_id", "scores", "posexplode(product_ids) as (at, product_id)"
    )
    return entries.selectExpr(
        "user_id", "at + 1L as rank", "product_id", "scores[at] as score"
    )


def to_item_block(items: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the product ids and embedding matrix of ``items``, sorted by product id."""
    items = items.sort_by("product_id")
    return items["product_id"].to_numpy(), to_matrix(items["embedding"], np.float32)


def iter_top_k_lists(
    scorer: BlockScorer,
    product_ids: np.ndarray,
    users: pa.RecordBatch | pa.Table,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Yield top-k lists for one item block, batching ``users`` to bound the scores in memory."""
    batch_size = max(_MAX_SCORES_PER_BATCH // len(product_ids), 1)
    for start in range(0, len(users), batch_size):
        batch, seen = users.slice(start, batch_size), None
        if "seen" in batch.column_names:
            user_idx = pc.list_parent_indices(batch["seen"]).to_numpy()
            seen = user_idx, np.searchsorted(
                product_ids, pc.list_flatten(batch["seen"]).to_numpy()
            )
        lengths, item_idx, scores = scorer.best(
            to_matrix(batch["embedding"], np.float32), k, seen
        )
        yield pa.record_batch(
            {
                "user_id": batch["user_id"].to_numpy(),
                "product_ids": to_lists(product_ids[item_idx], lengths),
                "scores": to_lists(scores, lengths),
            }
        )
