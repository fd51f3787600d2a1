"""Exact substring deduplication across a corpus using a distributed suffix sort.

Only the first ``length`` bytes of each suffix (its window) are compared. Suffixes are bucketed by
minimizer, the q-gram with the smallest hash in the window. Identical windows therefore share a
bucket, as do runs of adjacent suffixes, which are shuffled as one row and later as one excerpt.

1. Buckets whose q-gram occurs only once are pruned without extracting their text.
2. The remaining runs are extracted as excerpts. Identical excerpts are deduplicated into one row
   with a count, so any number of copies costs no more than two.
3. Tasks sort the suffixes of complete buckets by bucket-pointer refinement. A window is repeated if
   it equals its neighbour in the suffix array or its excerpt has multiple copies.
4. Skewed buckets too large for one task, such as that of a line found in a third of all documents,
   are split recursively using longer q-grams, up to the full window.

Hashes are used only for partitioning; windows are compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    sort_array,
    struct,
    substr,
    when,
)

from cartlight.functions.columns import total
from cartlight.llm.batches import (
    BLOCK_BYTES,
    flatten,
    iter_overlapping_blocks,
    iter_slices,
    temp_column_name,
    with_fields,
)
from cartlight.llm.corpus import digest, row_key, stage_to_scratch, text_bytes
from cartlight.llm.grams import run_start_mask, hash_ngrams, sliding_min
from cartlight.llm.suffix_sort import equal_to_next, sort_suffixes
from cartlight.operators.lookup import skew_aware_join
from cartlight.operators.sharding import default_shard, task_count
from cartlight.session import set_defaults
from cartlight.sources.scratch import release_materialized

# Average excerpt bytes per sort group, and the size above which a single bucket is split.
SORT_BYTES = 1 << 20
# Each split of oversized buckets divides the candidate q-grams per window by this factor.
NARROWING = 12

SPANS_SCHEMA = "array<struct<start: bigint, stop: bigint>>"

_POSITION_MASK = np.uint64((1 << 24) - 1)


def mark_repeats(
    docs: DataFrame, length: int = 200, sort_bytes: int = SORT_BYTES
) -> DataFrame:
    """Add ``repeats`` (the maximal byte spans to remove) and ``kept`` (the remaining bytes).

    A byte is removed if it lies in a ``length``-byte substring that also occurs elsewhere, in the
    same or another document. All occurrences are removed, including overlapping ones, and matches
    never cross document boundaries. Texts shorter than ``length`` are always kept. Duplicate rows
    count as separate occurrences.
    """
    marked = _strip_repeats(docs, length, sort_bytes, "kept binary", b"".join)
    return marked.withColumn("kept", coalesce("kept", text_bytes()))


def remove_repeats(
    docs: DataFrame, length: int = 200, sort_bytes: int = SORT_BYTES
) -> DataFrame:
    """Remove the spans found by ``mark_repeats`` from ``text`` and add them as ``repeats``.

    Multi-byte characters partially covered by a span are removed entirely. Null texts stay null.
    """

    def decode_and_join(segments: Iterator[bytes]) -> str:
        return "".join(segment.decode(errors="ignore") for segment in segments)

    deduped_col = temp_column_name()
    marked = _strip_repeats(
        docs, length, sort_bytes, f"{deduped_col} string", decode_and_join
    )
    return marked.withColumn("text", coalesce(deduped_col, "text")).drop(deduped_col)


def _strip_repeats(
    docs: DataFrame,
    length: int,
    sort_bytes: int,
    field_ddl: str,
    concat: Callable[..., bytes | str],
) -> DataFrame:
    """Add ``repeats`` and a ``field_ddl`` column with the retained segments joined by ``concat``.

    The latter is null for texts with no repeats.
    """
    if length < 1:
        raise ValueError(f"length must be positive, not {length}")
    set_defaults(docs.sparkSession)
    key_col = temp_column_name()
    runs_col = temp_column_name()
    copies = lit(1).alias("copies")
    texts = docs.select(row_key().alias("key"), text_bytes().alias("data"), copies)
    runs = _find_repeated_windows(texts, length, max(2 * length // 3, 1), sort_bytes)
    runs_by_key = stage_to_scratch(
        runs.groupBy("key").agg(collect_set(array("start", "stop")).alias(runs_col))
    )

    def remove_spans(text: bytes | None, windows: list[list[int]] | None) -> tuple:
        if text is None:
            return [], None
        spans = _merge_spans([(start, stop + length - 1) for start, stop in windows])
        return spans, concat(_iter_retained_segments(text, spans))

    # Only texts that contain repeats are sent to the Python workers.
    affected_text = when(col(runs_col).isNotNull(), text_bytes())
    joined = docs.withColumn(key_col, row_key()).join(
        runs_by_key.toDF(key_col, runs_col), key_col, "left"
    )
    marked = with_fields(
        joined,
        f"repeats {SPANS_SCHEMA}, {field_ddl}",
        remove_spans,
        affected_text,
        col(runs_col),
    )
    return marked.drop(key_col, runs_col)


def _find_repeated_windows(
    texts: DataFrame, length: int, choices: int, sort_bytes: int
) -> DataFrame:
    """Return runs (``key``, ``start``, ``stop``) of offsets in ``texts`` where a repeat starts.

    Each row of ``texts`` represents ``copies`` occurrences of its ``data``. Each window is bucketed
    by the minimizer of its ``choices`` candidate q-grams.
    """
    candidates = _extract_candidate_excerpts(texts, length, choices)
    excerpts = stage_to_scratch(
        candidates.groupBy("bucket", "excerpt", "data")
        .agg(F.sum("copies").alias("copies"), count("*").alias("uses"))
        .withColumn("bytes", F.length("data"))
    )
    bucket_sizes = excerpts.groupBy("bucket").agg(F.sum("bytes").alias("bucket_bytes"))
    total_bytes, max_bytes = bucket_sizes.agg(
        total("bucket_bytes"), F.max("bucket_bytes")
    ).first()
    sortable, skewed_repeats = excerpts, None
    if choices > 1 and total_bytes and max_bytes > sort_bytes:
        skewed_buckets = stage_to_scratch(
            bucket_sizes.filter(col("bucket_bytes") > sort_bytes)
        )
        with_sizes = skew_aware_join(
            excerpts, skewed_buckets, "bucket", "bucket_bytes", "left"
        )
        sortable = with_sizes.filter("bucket_bytes is null")
        skewed_excerpts = with_sizes.filter("bucket_bytes > 0").selectExpr(
            "excerpt as key", "data", "copies"
        )
        skewed_repeats = (
            _find_repeated_windows(
                skewed_excerpts, length, max(choices // NARROWING, 1), sort_bytes
            )
            .groupBy(col("key").alias("excerpt"))
            .agg(collect_list(struct("start", "stop")).alias("runs"))
            .join(excerpts.select("excerpt", "uses"), "excerpt")
        )
    repeats = (
        sortable.withColumn(
            "sort", default_shard("bucket", total_bytes // sort_bytes + 1)
        )
        .select("sort", "bucket", "excerpt", "data", "copies", "uses")
        .repartition(task_count(texts.sparkSession), "sort")
        .groupBy("sort")
        .applyInArrow(
            lambda group: _find_repeats_in_excerpts(group, length),
            f"excerpt binary, uses bigint, runs {SPANS_SCHEMA}",
        )
    )
    repeats = stage_to_scratch(
        repeats if skewed_repeats is None else repeats.unionByName(skewed_repeats)
    )
    release_materialized(excerpts)
    matches = skew_aware_join(
        candidates.select("key", "offset", "excerpt"), repeats, "excerpt", "uses"
    )
    return matches.select("key", "offset", inline("runs")).selectExpr(
        "key", "offset + start as start", "offset + stop as stop"
    )


def _extract_candidate_excerpts(
    texts: DataFrame, length: int, choices: int
) -> DataFrame:
    """Extract ``data``, with its source ``key`` and ``offset``, for runs whose q-gram repeats."""
    texts = texts.filter(F.length("data") >= length)
    schema = "key binary, offset int, windows int, bucket bigint, occurrences bigint"
    runs = stage_to_scratch(
        texts.mapInArrow(partial(_bucket_batches, length, choices), schema)
    )
    bucket_counts = runs.groupBy("bucket").agg(F.sum("occurrences").alias("size"))
    candidate_buckets = stage_to_scratch(bucket_counts.filter("size > 1"))
    candidate_runs = stage_to_scratch(
        skew_aware_join(runs.drop("occurrences"), candidate_buckets, "bucket", "size")
        .groupBy("key")
        .agg(
            sort_array(collect_set(struct("offset", "windows", "bucket"))).alias("runs")
        )
    )
    release_materialized(runs, candidate_buckets)
    data = substr("data", col("offset") + 1, col("windows") + (length - 1))
    candidates = stage_to_scratch(
        texts.join(candidate_runs, "key")
        .select("key", "data", "copies", inline("runs"))
        .select("key", "offset", "bucket", "copies", data.alias("data"))
        .withColumn("excerpt", digest(col("data")))
    )
    release_materialized(candidate_runs)
    return candidates


def _bucket_batches(
    length: int, choices: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = flatten(batch["data"])
        blocks = iter_overlapping_blocks(data, length)
        block_runs = [
            _bucket_runs(block, offset, bounds, length, choices)
            for offset, block in blocks
        ]
        row_indices, starts, n_windows, buckets, occurrences = map(
            np.concatenate, zip(*block_runs, strict=True)
        )
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_indices),
                "offset": (starts - bounds[row_indices]).astype(np.int32),
                "windows": n_windows.astype(np.int32),
                "bucket": buckets.view(np.int64),
                "occurrences": occurrences * batch["copies"].to_numpy()[row_indices],
            }
        )


def _bucket_runs(
    block: np.ndarray, offset: int, bounds: np.ndarray, length: int, choices: int
) -> tuple[np.ndarray, ...]:
    """Find runs of windows that share a bucket in a block at ``offset`` of the concatenated texts.

    Returns each run's row index, start, window count, bucket and minimizer occurrence count. The
    occurrence count exceeds one only in periodic text, where runs are merged up to ``length``
    windows to avoid emitting one row per period.
    """
    hashes = hash_ngrams(block, length - choices + 1)
    sort_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    minimizers = sliding_min(sort_keys, choices)
    is_run_start = run_start_mask(minimizers)
    bounds_in_block = bounds[
        slice(*np.searchsorted(bounds, [offset, offset + len(minimizers)]))
    ]
    is_run_start[bounds_in_block - offset] = True

    starts = np.flatnonzero(is_run_start)
    buckets = hashes[minimizers[starts] & _POSITION_MASK]
    stops = np.append(starts[1:], len(minimizers))
    starts += offset
    row_indices = np.searchsorted(bounds, starts, "right") - 1
    n_windows = (
        np.minimum(offset + stops, bounds[row_indices + 1] - length + 1) - starts
    )
    valid = n_windows > 0
    row_indices = row_indices[valid]
    starts = starts[valid]
    buckets = buckets[valid]
    n_windows = n_windows[valid]

    is_group_start = run_start_mask(buckets) | run_start_mask(row_indices)
    offset_in_group = starts - np.maximum.accumulate(
        np.where(is_group_start, starts, 0)
    )
    first_runs = np.flatnonzero(
        is_group_start | run_start_mask(offset_in_group // length)
    )
    occurrences = np.diff(first_runs, append=len(starts))
    return (
        row_indices[first_runs],
        starts[first_runs],
        np.add.reduceat(n_windows, first_runs),
        buckets[first_runs],
        occurrences,
    )


def _find_repeats_in_excerpts(excerpts: pa.Table, length: int) -> pa.Table:
    """Return the excerpts that contain repeats, with their ``runs``. Requires complete buckets."""
    excerpts = excerpts.sort_by("bucket")
    data, bounds = flatten(excerpts["data"])
    sizes = np.diff(bounds)
    is_window = np.repeat(bounds[1:], sizes) - np.arange(len(data)) >= length
    is_repeated = is_window & np.repeat(excerpts["copies"].to_numpy() > 1, sizes)
    # Identical windows share a bucket, so sort a few buckets at a time to fit in the CPU cache.
    bucket_bounds = bounds[
        np.append(run_start_mask(excerpts["bucket"].to_numpy()), True)
    ]
    for first, last in iter_slices(bucket_bounds, BLOCK_BYTES):
        block = slice(bucket_bounds[first], bucket_bounds[last])
        suffixes = sort_suffixes(data[block], length)
        windows = suffixes[is_window[block][suffixes]]
        match_indices = equal_to_next(data[block], windows, length)
        is_repeated[block][windows[np.append(match_indices, match_indices + 1)]] = True

    edges = np.union1d(np.flatnonzero(run_start_mask(is_repeated)), bounds)
    starts = edges[:-1][is_repeated[edges[:-1]]]
    stops = edges[1:][is_repeated[edges[:-1]]]
    row_indices = np.searchsorted(bounds, starts, "right") - 1
    list_offsets = np.flatnonzero(run_start_mask(row_indices))
    spans = [starts - bounds[row_indices], stops - bounds[row_indices]]
    runs = pa.ListArray.from_arrays(
        np.append(list_offsets, len(row_indices)).astype(np.int32),
        pa.StructArray.from_arrays(spans, ["start", "stop"]),
    )
    return (
        excerpts.select(["excerpt", "uses"])
        .take(row_indices[list_offsets])
        .append_column("runs", runs)
    )


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(stop, merged[-1][1])
        else:
            merged.append((start, stop))
    return merged


def _iter_retained_segments(
    text: bytes, spans: list[tuple[int, int]]
) -> Iterator[bytes]:
    edges = [0, *(edge for span in spans for edge in span), len(text)]
    return (
        text[start:stop] for start, stop in zip(edges[::2], edges[1::2], strict=True)
    )
