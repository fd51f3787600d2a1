"""Exact top-k search by inner product, with distributed histogram selection.

A block of queries is broadcast and scored against each candidate partition. Instead of shuffling
scores, tasks emit histograms, which are summed to find the bin containing each query's k-th score.
The next pass subdivides that bin. Once a bin is a single score with too many ties, it is subdivided
by id. A final pass keeps only the rows up to the cutoff, regardless of how many vectors are equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    expr,
    floor,
    forall,
    isnotnull,
    lit,
    row_number,
    sqrt,
    transform,
    when,
)

from cartlight.functions.columns import finite
from cartlight.llm.corpus import stage_to_scratch
from cartlight.operators.ordering import with_position
from cartlight.operators.sharding import repartition_evenly
from cartlight.sources.scratch import release_materialized
from cartlight.sources.tables import create_small_dataframe

BINS = 256
BLOCK_QUERIES = 4_096
MAX_SCORES_PER_BATCH = 1 << 20

RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"

# Score and id bounds of a bin's rows. They also define the range that the next pass subdivides.
_BOUND_COLUMNS = ("score_min", "score_max", "vec_id_min", "vec_id_max")


def quantise(embedding: Column, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or non-finite."""
    is_valid = forall(embedding, lambda x: finite(x).isNotNull())
    return when(
        is_valid, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


def exact_top_k(
    queries: DataFrame, candidates: DataFrame, k: int, block_size: int = BLOCK_QUERIES
) -> DataFrame:
    """Return up to ``k`` top candidates per query as (query_id, 1-based rank, vec_id, score).

    Both inputs need ``vec_id`` and an integer array ``vector``; other columns are ignored. Ties
    are broken by ascending id, and a query never matches its own id. Rows with a null id, vector
    or component are excluded, duplicate rows count separately, and shorter vectors are zero-padded.
    Raises ``ValueError`` if an inner product could overflow 64 bits.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    candidates = stage_to_scratch(
        repartition_evenly(_filter_valid_vectors(candidates), "vec_id")
    )
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    max_norm = candidates.agg(F.max(norm)).first()[0] or 0.0
    indexed_queries = with_position(
        _filter_valid_vectors(queries), ["vec_id", "vector"]
    )
    results = [create_small_dataframe(queries.sparkSession, [], RESULT_SCHEMA)]
    for start in range(0, indexed_queries.count(), block_size):
        block = indexed_queries.filter(
            col("position").between(start, start + block_size - 1)
        )
        state = _find_cutoffs(
            _SearchState.start(block.toArrow(), k, max_norm), candidates
        )
        results.append(stage_to_scratch(_select_top_k(state, candidates, k)))
    release_materialized(candidates)
    return reduce(DataFrame.union, results)


@dataclass(frozen=True)
class _SearchState:
    """Queries with their score and id bounds (``boxes``) and the row count ``needed`` from each."""

    ids: np.ndarray
    vectors: np.ndarray
    boxes: np.ndarray
    needed: np.ndarray

    @classmethod
    def start(cls, queries: pa.Table, k: int, max_norm: float) -> _SearchState:
        vectors = _to_matrix(queries["vector"].combine_chunks())
        score_bound = np.linalg.norm(vectors, axis=1) * max_norm * (1 + 1e-9) + 1
        if score_bound.max() >= 2.0**62:
            raise ValueError("the vectors are too long for 64-bit inner products")
        # Doubles multiply much faster, and are exact while every sum stays below 2**53.
        vectors = vectors.astype(np.float64) if score_bound.max() < 2.0**53 else vectors
        limits = np.iinfo(np.int64)
        bounds = np.tile([0, 0, limits.min, limits.max], (len(vectors), 1))
        bounds[:, 0], bounds[:, 1] = -score_bound, score_bound
        return cls(
            queries["vec_id"].to_numpy(), vectors, bounds, np.full(len(vectors), k)
        )

    def only(self, query_indices: np.ndarray) -> _SearchState:
        return _SearchState(*(values[query_indices] for values in vars(self).values()))

    def histograms(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield counts and bounds for just enough top bins to cover ``needed`` rows per batch."""
        low, high, min_id, max_id = self.boxes.T[:, :, None]
        split_by_id = low == high
        spans = np.where(split_by_id, max_id - min_id, high - low).view(np.uint64)
        row_starts = np.arange(len(self.ids))[:, None] * (BINS + 1)
        for ids, scores in self._scores(batches):
            in_bounds = (
                (scores >= low) & (scores <= high) & (ids >= min_id) & (ids <= max_id)
            )
            in_bounds &= ids != self.ids[:, None]
            distance = np.where(split_by_id, ids - min_id, high - scores).view(
                np.uint64
            )
            bins = np.where(in_bounds, distance // (spans // BINS + 1), BINS).view(
                np.int64
            )
            counts = np.bincount(
                (row_starts + bins).ravel(), minlength=len(bins) * (BINS + 1)
            )
            before_cutoff = (
                counts.reshape(len(bins), -1).cumsum(axis=1) < self.needed[:, None]
            )
            query, row = np.nonzero(
                in_bounds & (bins <= before_cutoff.sum(axis=1, keepdims=True))
            )
            columns = [query, bins[query, row], scores[query, row], ids[row]]
            binned = pa.table(columns, ["query", "bin", "score", "vec_id"])
            aggs = [
                ([], "count_all"),
                *(tuple(name.rsplit("_", 1)) for name in _BOUND_COLUMNS),
            ]
            yield from binned.group_by(["query", "bin"], False).aggregate(
                aggs
            ).to_batches()

    def winners(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the candidates that rank above or within each query's bounds."""
        low, high, _, max_id = self.boxes.T[:, :, None]
        for ids, scores in self._scores(batches):
            meets_cutoff = (scores > high) | (scores >= low) & (ids <= max_id)
            query, row = np.nonzero(meets_cutoff & (ids != self.ids[:, None]))
            columns = [query, self.ids[query], ids[row], scores[query, row]]
            yield pa.record_batch(columns, ["query", "query_id", "vec_id", "score"])

    def _scores(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        chunk_size = max(MAX_SCORES_PER_BATCH // len(self.ids), 1)
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch.slice(start, chunk_size)
                vectors = _to_matrix(chunk["vector"]).astype(self.vectors.dtype)
                n_dims = min(vectors.shape[1], self.vectors.shape[1])
                scores = self.vectors[:, :n_dims] @ vectors[:, :n_dims].T
                yield chunk["vec_id"].to_numpy(), scores.astype(np.int64)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("bigint"), col("vector").cast("array<bigint>"))
    return typed.dropna().filter(forall("vector", isnotnull))


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _find_cutoffs(state: _SearchState, candidates: DataFrame) -> _SearchState:
    """Narrow each query's bounds until the rows within are all needed or share a score and id."""
    state = replace(state, boxes=state.boxes.copy(), needed=state.needed.copy())
    schema = ", ".join(
        f"{name} bigint" for name in ("query", "bin", "count_all", *_BOUND_COLUMNS)
    )
    bound_aggs = [expr(f"{name[-3:]}({name}) as {name}") for name in _BOUND_COLUMNS]
    pending = np.arange(len(state.ids))
    while len(pending):
        # Collects at most BINS rows per query in the block.
        histograms = (
            candidates.mapInArrow(state.only(pending).histograms, schema)
            .groupBy("query", "bin")
            .agg(F.sum("count_all").alias("rows"), *bound_aggs)
            .toArrow()
            .sort_by([("query", "ascending"), ("bin", "ascending")])
        )
        query = pending[histograms["query"].to_numpy()]
        counts = histograms["rows"].to_numpy()
        offsets = np.cumsum(counts) - counts
        remaining = state.needed[query] - (
            offsets - offsets[np.searchsorted(query, query)]
        )
        needed_bins = np.flatnonzero(remaining > 0)
        cutoff = needed_bins[np.diff(query[needed_bins], append=-1) != 0]
        bounds = np.column_stack(
            [histograms[name].to_numpy()[cutoff] for name in _BOUND_COLUMNS]
        )
        state.boxes[query[cutoff]], state.needed[query[cutoff]] = (
            bounds,
            remaining[cutoff],
        )
        can_split = (bounds[:, 0] < bounds[:, 1]) | (bounds[:, 2] < bounds[:, 3])
        pending = query[cutoff][can_split & (counts[cutoff] > remaining[cutoff])]
    return state


def _select_top_k(state: _SearchState, candidates: DataFrame, k: int) -> DataFrame:
    schema = "query bigint, query_id bigint, vec_id bigint, score bigint"
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )
    selected = candidates.mapInArrow(state.winners, schema)
    return selected.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        f"rank <= {k}"
    )
