"""Matrix factorisation of purchases using implicit-feedback alternating least squares (ALS).

The objective follows Hu, Koren and Volinsky (2008), as does MLlib's ALS. MLlib is not used for
three reasons: it sends the vectors of all buyers of a best seller to one task, it only supports
32-bit ids, and it cannot warm-start from stored vectors. Here, hot products and users are split
across shards, and their partial normal equations are summed before solving.

Product shards need almost one user vector per pair. When many pairs share few products, the product
vectors are broadcast instead, so only the summed equations are shuffled and the users are not.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    isnotnull,
    lit,
    posexplode,
    sort_array,
)

from cartlight.functions.arrow import to_matrix, to_vectors
from cartlight.functions.columns import random_vector, seeded_hash
from cartlight.operators.purchases import ID_COLUMNS, PAIR, SIDED_ID
from cartlight.operators.sampling import DEFAULT_SEED
from cartlight.operators.sharding import (
    by_shard,
    held_by_shard,
    default_shard,
    shard_count,
    tasks_for_rows,
    with_shard,
)
from cartlight.sources.scratch import release_materialized, materialize

logger = logging.getLogger(__name__)

# Maximum number of equation terms (256 MB) a task accumulates for one section of the catalogue.
MAX_SUMMED_TERMS = 1 << 25
# Each section requires a pass over the users. At rank 64 this limit covers 62,600 products.
MAX_SECTIONS = 4
# From this many buyers per product per dimension, equations are smaller than the buyers' vectors.
MIN_BUYERS_PER_RANK = 8
PAIRS_PER_BLOCK = 1 << 20

_INTERACTIONS_PER_BATCH = 1 << 11
_OPPOSITE_SIDE = {"user": "item", "item": "user"}
_INIT_STDDEV = 0.1
_VECTORS_SCHEMA = "original_id bigint, embedding array<float>"
# Each task output row holds an embedding, a split id's partial equations, or a summary (null id).
_RESULTS_SCHEMA = f"{_VECTORS_SCHEMA}, terms array<double>"
# A catalogue partition's packed equations or vectors, and its contribution to the objective.
_PARTS_SCHEMA = "part int, numbers binary, objective double"


@dataclass(frozen=True)
class FactorSettings:
    """ALS hyperparameters.

    Purchased pairs have target 1 and weight 1 + ``confidence``; others have target 0 and weight 1.
    Training stops when an iteration's relative improvement in the objective falls below
    ``tolerance``, or after at most ``sweeps`` iterations.
    """

    rank: int = 64
    sweeps: int = 50
    tolerance: float = 0.005
    confidence: float = 4.0
    regularisation: float = 10.0
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if (
            min(self.rank, self.sweeps) < 1
            or self.regularisation <= 0
            or self.confidence < 0
        ):
            raise ValueError(
                f"rank, sweeps and regularisation must be positive: {self}"
            )


def fit_factors(
    pairs: DataFrame,
    settings: FactorSettings = FactorSettings(),
    stored: DataFrame | None = None,
) -> DataFrame:
    """Fit user and product factors to distinct ``pairs``; return (side, original_id, embedding).

    ``stored`` vectors with the same schema provide a warm start. They also replace zero as the
    regularisation targets (anchors), so updated and untouched vectors stay comparable. The
    objective is logged after each iteration.
    """
    pairs = materialize(pairs.select(*PAIR))
    n_pairs, rank = pairs.count(), settings.rank
    max_products = min(
        MAX_SECTIONS * _section_size(rank), n_pairs // (MIN_BUYERS_PER_RANK * rank)
    )
    products = (
        pairs.select("product_id")
        .distinct()
        .limit(max_products + 1)
        .toArrow()["product_id"]
    )
    if 0 < len(products) <= max_products:
        return _fit_by_baskets(
            pairs, n_pairs, np.sort(products.to_numpy()), settings, stored
        )
    return _fit_by_shards(pairs, n_pairs, settings, stored)


def _fit_by_shards(
    pairs: DataFrame, n_pairs: int, settings: FactorSettings, stored: DataFrame | None
) -> DataFrame:
    edges = pairs
    for side, id_column in ID_COLUMNS.items():
        renames = {"shard": f"{side}_shard", "is_split": f"{side}_is_split"}
        edges = with_shard(edges, id_column, n_pairs).withColumnsRenamed(renames)
    edges = materialize(edges)
    release_materialized(pairs)
    solver = _Solver(edges, shard_count(n_pairs), settings, stored)

    items = solver.starting_items()
    users = None
    previous_loss = math.inf
    with solver.holding("user") as by_user, solver.holding("item") as by_item:
        for iteration in range(1, settings.sweeps + 1):
            release_materialized(*(users.tables if users else ()))
            users = solver.solve("user", by_user, items)
            release_materialized(*items.tables)
            items = solver.solve("item", by_item, users)
            # With optimal item factors, the squared error follows from their equations alone.
            loss = (1 + settings.confidence) * n_pairs - items.explained + users.penalty
            if _should_stop(iteration, previous_loss, loss, settings):
                break
            previous_loss = loss
    release_materialized(edges, solver.routes)
    return users.vectors.unionByName(items.vectors)


def _fit_by_baskets(
    pairs: DataFrame,
    n_pairs: int,
    products: np.ndarray,
    settings: FactorSettings,
    stored: DataFrame | None,
) -> DataFrame:
    """Fit with broadcast item factors: each task solves its users and sums the item equations."""
    spark = pairs.sparkSession
    n_tasks = pairs.sparkSession.sparkContext.defaultParallelism
    ids = pa.table({"side": ["item"] * len(products), "original_id": products})
    item_indices = pa.array(np.arange(len(products), dtype=np.int32))
    catalogue = spark.createDataFrame(ids.append_column("place", item_indices))
    initial = (
        _with_initial_embeddings(catalogue, settings, stored).toArrow().sort_by("place")
    )
    items, anchors = to_matrix(initial["embedding"]), np.zeros(
        (len(products), settings.rank)
    )
    if stored is not None:
        anchors = _look_up(
            initial.filter(pc.field("is_stored")), products, settings.rank
        )
    baskets, anchors = _build_baskets(
        pairs, n_pairs, catalogue, stored
    ), anchors.astype(np.float32)

    cached_baskets = baskets.repartition(n_tasks, "original_id").persist()
    previous_loss = math.inf
    size = _section_size(settings.rank)
    sections = [slice(start, start + size) for start in range(0, len(products), size)]
    try:
        for iteration in range(1, settings.sweeps + 1):
            items_bc = spark.sparkContext.broadcast(items)
            solved = pa.concat_tables(
                cached_baskets.mapInArrow(
                    partial(_sum_equations, items_bc, section, settings, n_tasks),
                    _PARTS_SCHEMA,
                )
                .repartitionById(n_tasks, "part")
                .mapInArrow(
                    partial(_solve_equations, anchors[section], settings, n_tasks),
                    _PARTS_SCHEMA,
                )
                .toArrow()
                .sort_by("part")
                for section in sections
            )
            items = np.frombuffer(b"".join(solved["numbers"].to_pylist())).reshape(
                items.shape
            )
            loss = (1 + settings.confidence) * n_pairs + pc.sum(
                solved["objective"]
            ).as_py()
            if _should_stop(iteration, previous_loss, loss, settings):
                break
            previous_loss = loss
            items_bc.unpersist()
        # User factors are not saved during training, so recompute those of the final iteration.
        users = materialize(
            cached_baskets.mapInArrow(
                partial(_solve_user_vectors, items_bc, settings), _VECTORS_SCHEMA
            )
        )
    finally:
        cached_baskets.unpersist()
    release_materialized(pairs, baskets)
    item_vectors = spark.createDataFrame(
        ids.append_column("embedding", to_vectors(items))
    )
    return users.select(lit("user").alias("side"), "*").unionByName(item_vectors)


def _should_stop(
    iteration: int, previous_loss: float, loss: float, settings: FactorSettings
) -> bool:
    logger.info("sweep %d: objective %s", iteration, loss)
    return (
        iteration == settings.sweeps
        or previous_loss - loss <= settings.tolerance * loss
    )


def _with_initial_embeddings(
    items: DataFrame, settings: FactorSettings, stored: DataFrame | None
) -> DataFrame:
    """Add each item's initial ``embedding``: the stored one if present, otherwise a random one."""
    items = items.withColumn(
        "bits", seeded_hash(settings.seed, "factors", "original_id")
    )
    random_init = random_vector(settings.rank, _INIT_STDDEV, "bits")
    if stored is None:
        return items.withColumn("embedding", random_init)
    columns = {
        "is_stored": isnotnull("embedding"),
        "embedding": coalesce("embedding", random_init),
    }
    return items.join(stored.filter("side = 'item'"), SIDED_ID, "left").withColumns(
        columns
    )


def _build_baskets(
    pairs: DataFrame, n_pairs: int, catalogue: DataFrame, stored: DataFrame | None
) -> DataFrame:
    """Collect each user's item indices (``places``) and join any stored embedding.

    The length of each list is bounded by the catalogue size.
    """
    item_indices = broadcast(catalogue.selectExpr("original_id as product_id", "place"))
    baskets = (
        pairs.join(item_indices, "product_id")
        .selectExpr("user_id as original_id", "place")
        .repartition(tasks_for_rows(pairs.sparkSession, n_pairs), "original_id")
        .groupBy("original_id")
        .agg(sort_array(collect_list("place")).alias("places"))
    )
    if stored is not None:
        baskets = baskets.join(
            stored.filter("side = 'user'").drop("side"), "original_id", "left"
        )
    return materialize(baskets)


def _term_count(rank: int) -> int:
    """Count the terms in one id's equations: the upper triangle plus the right-hand side."""
    return rank * (rank + 1) // 2 + rank


def _section_size(rank: int) -> int:
    return MAX_SUMMED_TERMS // _term_count(rank)


def _blocks(baskets: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield the baskets as tables of about ``PAIRS_PER_BLOCK`` pairs, each sorted by user."""
    block, n_pairs = [], 0
    for batch in baskets:
        block.append(batch)
        n_pairs += len(batch["places"].flatten())
        if n_pairs >= PAIRS_PER_BLOCK:
            yield pa.Table.from_batches(block).sort_by("original_id")
            block, n_pairs = [], 0
    if n_pairs:
        yield pa.Table.from_batches(block).sort_by("original_id")


def _solve_baskets(
    baskets: pa.Table, items: np.ndarray, settings: FactorSettings
) -> tuple[np.ndarray, float]:
    """Return the optimal user factors for fixed ``items``, and their regularisation penalty."""
    anchors = np.zeros((len(baskets), settings.rank))
    if "embedding" in baskets.column_names:
        is_stored = pc.is_valid(baskets["embedding"]).to_numpy()
        anchors[is_stored] = to_matrix(baskets["embedding"].drop_null()).reshape(
            -1, settings.rank
        )
    item_indices = pc.list_flatten(baskets["places"]).to_numpy()
    counts = pc.list_value_length(baskets["places"]).to_numpy()
    base_lhs = items.T @ items + settings.regularisation * np.eye(settings.rank)
    users, _ = _solve_ids(
        items.astype(np.float32), item_indices, counts, anchors, base_lhs, settings
    )
    return users, settings.regularisation * np.sum((users - anchors) ** 2)


def _solve_user_vectors(
    items: Broadcast, settings: FactorSettings, baskets: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _blocks(baskets):
        users = to_vectors(_solve_baskets(block, items.value, settings)[0])
        yield from block.select(["original_id"]).append_column(
            "embedding", users
        ).to_batches()


def _sum_equations(
    items: Broadcast,
    section: slice,
    settings: FactorSettings,
    parts: int,
    baskets: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a task's partial item equations per partition of ``section``, and its user penalty."""
    rank = settings.rank
    n_products = len(items.value[section])
    penalty = 0.0
    triu_indices = np.flatnonzero(np.triu(np.ones((rank, rank))))
    terms = np.zeros((n_products, _term_count(rank)))
    gram = np.zeros((rank, rank))
    lhs, rhs = terms[:, :-rank], terms[:, -rank:]
    for block in _blocks(baskets):
        users, block_penalty = _solve_baskets(block, items.value, settings)
        gram = gram + users.T @ users
        penalty = penalty + block_penalty
        users = users.astype(np.float32)
        purchases = block["places"].combine_chunks()
        item_indices = purchases.flatten()
        buyers = (
            pc.list_parent_indices(purchases)
            .take(pc.sort_indices(item_indices))
            .to_numpy()
        )
        counts = np.bincount(item_indices)
        for item_index, item_buyers in enumerate(
            np.split(buyers, np.cumsum(counts)[:-1])[section]
        ):
            for start in range(0, len(item_buyers), _INTERACTIONS_PER_BATCH):
                vectors = users.take(
                    item_buyers[start : start + _INTERACTIONS_PER_BATCH], 0
                ).astype(np.float64)
                lhs[item_index] += (vectors.T @ vectors).take(triu_indices)
                rhs[item_index] += vectors.sum(axis=0)
    lhs *= settings.confidence
    lhs += gram.take(triu_indices)
    rhs *= 1 + settings.confidence
    for part, part_terms in enumerate(np.array_split(terms, parts)):
        yield _build_part_batch(
            part, part_terms, 0.0 if part or section.start else penalty
        )


def _solve_equations(
    anchors: np.ndarray,
    settings: FactorSettings,
    parts: int,
    sums: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge all tasks' partial ``sums`` for one catalogue partition and solve for its factors."""
    rank = settings.rank
    reg_param = settings.regularisation
    part, terms, loss = None, 0.0, 0.0
    for row in (row for batch in sums for row in batch.to_pylist()):
        part, loss = row["part"], loss + row["objective"]
        terms += np.frombuffer(row["numbers"]).reshape(-1, _term_count(rank))
    if part is None:
        return
    anchors = np.array_split(anchors, parts)[part].astype(np.float64)
    lhs, (rows, columns) = np.empty((len(terms), rank, rank)), np.triu_indices(rank)
    lhs[:, rows, columns] = lhs[:, columns, rows] = terms[:, :-rank]
    lhs += reg_param * np.eye(rank)
    rhs = terms[:, -rank:] + reg_param * anchors
    factors = np.linalg.solve(lhs, rhs[:, :, None])[:, :, 0]
    yield _build_part_batch(
        part, factors, loss - np.sum(rhs * factors) + reg_param * np.sum(anchors**2)
    )


def _build_part_batch(part: int, values: np.ndarray, loss: float) -> pa.RecordBatch:
    columns = [pa.array([part], pa.int32()), [values.tobytes()], [loss]]
    return pa.record_batch(columns, ["part", "numbers", "objective"])


class _SideFactors(NamedTuple):
    """User or item factors, with their backing tables and aggregate statistics."""

    vectors: DataFrame
    tables: list[DataFrame]
    gram: np.ndarray
    explained: float
    penalty: float


class _Solver:
    """Sharded ALS solver. ``routes`` maps each id to the opposite-side shards using its vector."""

    def __init__(
        self,
        edges: DataFrame,
        n_shards: int,
        settings: FactorSettings,
        stored: DataFrame | None,
    ):
        self._edges = edges
        self._shards = n_shards
        self._settings = settings
        self._stored = stored
        split_flags = (bool_or(f"{side}_is_split").alias(side) for side in ID_COLUMNS)
        self._has_split_ids = edges.agg(*split_flags).first()
        routes_expr = (
            "stack(2, 'user', user_id, item_shard, 'item', product_id, user_shard)"
        )
        self.routes = materialize(
            edges.selectExpr(routes_expr).toDF(*SIDED_ID, "shard").distinct()
        )

    def starting_items(self) -> _SideFactors:
        items = self.routes.filter("side = 'item'").select(*SIDED_ID).distinct()
        items = _with_initial_embeddings(items, self._settings, self._stored)

        def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                factors = to_matrix(batch["embedding"])
                yield from _build_results(
                    batch["original_id"], factors, factors, factors, 0.0
                ).to_batches()

        initial = items.select("original_id", "embedding")
        return self._side(
            "item", [materialize(initial.mapInArrow(summarise, _RESULTS_SCHEMA))]
        )

    def holding(self, side: str) -> AbstractContextManager[GroupedData]:
        """Group the pairs by the shards of ``side``, shuffling once for all iterations."""
        edges = self._edges.selectExpr(
            f"{side}_shard as shard",
            f"{side}_is_split as is_split",
            f"{ID_COLUMNS[side]} as own_id",
            f"{ID_COLUMNS[_OPPOSITE_SIDE[side]]} as other_id",
        )
        return held_by_shard(edges, self._shards)

    def solve(self, side: str, edges: GroupedData, fixed: _SideFactors) -> _SideFactors:
        """Solve for the factors of ``side``, given the ``fixed`` factors of the opposite side."""
        settings = self._settings
        base_lhs = fixed.gram + settings.regularisation * np.eye(settings.rank)
        vectors = fixed.vectors.join(self.routes.filter(col("side") != side), SIDED_ID)
        if self._stored is not None:
            anchors = self._stored.filter(col("side") == side)
            anchor_shard = default_shard("original_id", self._shards)
            vectors = vectors.unionByName(anchors.withColumn("shard", anchor_shard))

        def solve_shard(edge_rows: pa.Table, vector_rows: pa.Table) -> pa.Table:
            return _solve_shard(edge_rows, vector_rows, side, base_lhs, settings)

        def solve_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _solve_split_ids(batch, base_lhs, settings).to_batches()

        shards = edges.cogroup(by_shard(vectors, self._shards))
        tables = [materialize(shards.applyInArrow(solve_shard, _RESULTS_SCHEMA))]
        if self._has_split_ids[side]:
            cells = _sum_terms(tables[0].filter("original_id is not null"))
            sorted_terms = expr(
                "sort_array(collect_list(struct(cell, term))).term as terms"
            )
            equations = cells.groupBy("original_id").agg(sorted_terms)
            tables.append(
                materialize(equations.mapInArrow(solve_split, _RESULTS_SCHEMA))
            )
        return self._side(side, tables)

    def _side(self, side: str, tables: list[DataFrame]) -> _SideFactors:
        results = reduce(DataFrame.union, tables)
        rank = self._settings.rank
        cells = _sum_terms(results.filter("original_id is null")).toArrow()
        *gram, explained, penalty = np.bincount(
            cells["cell"], cells["term"], rank * rank + 2
        )
        solved = results.filter("embedding is not null")
        vectors = solved.select(lit(side).alias("side"), "original_id", "embedding")
        return _SideFactors(
            vectors, tables, np.reshape(gram, (rank, rank)), explained, penalty
        )


def _sum_terms(parts: DataFrame) -> DataFrame:
    """Sum terms element-wise, aggregating map-side so no task receives all of an id's rows."""
    cells = parts.select("original_id", posexplode("terms").alias("cell", "term"))
    return cells.groupBy("original_id", "cell").agg(F.sum("term").alias("term"))


def _build_results(
    ids: np.ndarray,
    factors: np.ndarray,
    rhs: np.ndarray,
    anchors: np.ndarray,
    reg_param: float,
) -> pa.Table:
    """Build the embedding rows and a summary row with their Gram matrix and two objective terms."""
    explained = np.sum(rhs * factors) - reg_param * np.sum(anchors**2)
    penalty = reg_param * np.sum((factors - anchors) ** 2)
    summary = np.r_[(factors.T @ factors).ravel(), explained, penalty]
    vectors = pa.table({"original_id": ids, "embedding": to_vectors(factors)})
    return _concat_tables(vectors, pa.table({"terms": [summary]}))


def _concat_tables(*tables: pa.Table) -> pa.Table:
    return pa.concat_tables(tables, promote_options="default")


def _solve_shard(
    edges: pa.Table,
    vectors: pa.Table,
    side: str,
    base_lhs: np.ndarray,
    settings: FactorSettings,
) -> pa.Table:
    """Return factors for the shard's unsplit ids and partial equations for its split ids."""
    edges = edges.sort_by([("own_id", "ascending"), ("other_id", "ascending")])
    id_stats = edges.group_by("own_id", use_threads=False).aggregate(
        [("is_split", "any"), ([], "count_all")]
    )
    id_stats = id_stats.sort_by("own_id")
    ids = id_stats["own_id"].to_numpy()
    counts = id_stats["count_all"].to_numpy()
    starts = np.cumsum(counts) - counts

    fixed = vectors.filter(pc.field("side") != side).sort_by("original_id")
    fixed_factors = to_matrix(fixed["embedding"]).reshape(-1, settings.rank)
    fixed_indices = np.searchsorted(
        fixed["original_id"].to_numpy(), edges["other_id"].to_numpy()
    )
    stored = vectors.filter(pc.field("side") == side)
    anchors = _look_up(stored, ids, settings.rank)

    factors, rhs = _solve_ids(
        fixed_factors, fixed_indices, counts, anchors, base_lhs, settings
    )

    is_split = id_stats["is_split_any"].to_numpy()
    partials = []
    for i in np.flatnonzero(is_split):
        edge_factors = fixed_factors[fixed_indices[starts[i] : starts[i] + counts[i]]]
        lhs = settings.confidence * (edge_factors.T @ edge_factors)
        partials.append(np.r_[lhs.ravel(), rhs[i], anchors[i]])
    unsplit = (values[~is_split] for values in (ids, factors, rhs, anchors))
    split = {
        "original_id": ids[is_split],
        "terms": pa.array(partials, pa.list_(pa.float64())),
    }
    return _concat_tables(
        _build_results(*unsplit, settings.regularisation), pa.table(split)
    )


def _solve_ids(
    fixed_factors: np.ndarray,
    fixed_indices: np.ndarray,
    counts: np.ndarray,
    anchors: np.ndarray,
    base_lhs: np.ndarray,
    settings: FactorSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Solve each id's normal equations and return the factors and right-hand sides.

    ``fixed_indices`` lists rows of ``fixed_factors``, with ``counts[i]`` consecutive entries for
    the i-th id.
    """
    # Change basis so that the left-hand side term shared by all ids becomes the identity.
    cholesky = np.linalg.cholesky(base_lhs)
    basis = np.linalg.inv(cholesky).T
    whitened = fixed_factors @ basis
    rhs = settings.regularisation * anchors @ basis
    factors = np.empty_like(rhs)
    starts = np.cumsum(counts) - counts
    for count in np.unique(counts):
        rows = np.flatnonzero(counts == count)
        batch_size = math.ceil(_INTERACTIONS_PER_BATCH / count)
        for batch in np.split(rows, range(batch_size, len(rows), batch_size)):
            edge_factors = whitened.take(
                fixed_indices[starts[batch, None] + np.arange(count)], 0
            )
            rhs[batch] += (1 + settings.confidence) * edge_factors.sum(axis=1)
            factors[batch] = _solve_batched(
                edge_factors, rhs[batch, :, None], settings.confidence
            )
    return factors @ basis.T, rhs @ cholesky.T


def _look_up(vectors: pa.Table, ids: np.ndarray, rank: int) -> np.ndarray:
    """Return the embeddings for ``ids`` (sorted ascending), with zeros for any that are missing."""
    matched = vectors.filter(pc.field("original_id").isin(ids))
    embeddings = np.zeros((len(ids), rank))
    if len(matched):
        embeddings[np.searchsorted(ids, matched["original_id"])] = to_matrix(
            matched["embedding"]
        )
    return embeddings


def _solve_batched(
    factors: np.ndarray, rhs: np.ndarray, confidence: float
) -> np.ndarray:
    """Solve (I + c B^T B) x = rhs for a batch of matrices B with the same shape.

    Most ids have fewer interactions than the rank, so the Woodbury identity gives a smaller system.
    """
    _, count, rank = factors.shape
    if count >= rank:
        return np.linalg.solve(np.eye(rank) + confidence * (factors.mT @ factors), rhs)[
            :, :, 0
        ]
    inner = np.linalg.solve(
        np.eye(count) + confidence * (factors @ factors.mT), factors @ rhs
    )
    return (rhs - confidence * (factors.mT @ inner))[:, :, 0]


def _solve_split_ids(
    batch: pa.RecordBatch, base_lhs: np.ndarray, settings: FactorSettings
) -> pa.Table:
    """Solve the summed equations of split ids, packed as matrix, right-hand side and anchor."""
    terms = to_matrix(batch["terms"]).reshape(len(batch), -1, settings.rank)
    rhs, anchors = terms[:, -2], terms[:, -1]
    factors = np.linalg.solve(base_lhs + terms[:, :-2], rhs[:, :, None])[:, :, 0]
    return _build_results(
        batch["original_id"], factors, rhs, anchors, settings.regularisation
    )
