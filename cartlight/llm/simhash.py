"""Near-duplicate detection using SimHash fingerprints and a binary trie self-join.

Fingerprints are deduplicated before comparison. The 64 bits are split into more blocks than the
maximum Hamming distance, so two matching fingerprints are identical in some blocks. For each
combination of such blocks, the fingerprints that agree on them form a trie, which is self-joined.

The sorted leaves of all tries are split into fixed-size pages. A page is joined with itself, and
with other pages only where a trie spans both, so a very large cluster is spread across many tasks.
Each join emits a spanning forest of its matches rather than all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnull,
    sort_array,
    struct,
)
from xxhash import xxh64_intdigest

from cartlight.functions.columns import long_array
from cartlight.llm.batches import iter_text_chunks, temp_column_name, with_fields
from cartlight.llm.corpus import row_key, stage_to_scratch, text_bytes
from cartlight.llm.grams import run_start_mask
from cartlight.llm.hamming_trie import Trie
from cartlight.operators.components import connected_components
from cartlight.operators.lookup import skew_aware_join
from cartlight.operators.ordering import with_position
from cartlight.operators.sharding import repartition_evenly
from cartlight.sources.scratch import release_materialized

HASH_SEED = 42
PAGE_LEAVES = 1 << 15


def simhash(text: bytes, shingle_words: int = 4) -> int:
    """Compute a signed 64-bit SimHash, setting each bit that is set in over half the shingle hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """
    votes, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
        votes += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hashes)
    return int.from_bytes(np.packbits(2 * votes > n_shingles).tobytes(), signed=True)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each row.

    Fingerprints match if their Hamming distance is at most ``max_distance``. ``component_id`` is
    the smallest id in the row's connected component, including its own, and is null only if all
    those ids are null. Texts with no words share fingerprint 0 and are matched like any other.
    """
    hashed = stage_to_scratch(
        _with_simhash(docs, shingle_words).select("doc_id", "fingerprint")
    )
    summary = _summarise_components(hashed, "doc_id", max_distance)
    return skew_aware_join(hashed, summary, "fingerprint", "copies").select(
        "doc_id", "fingerprint", col("first").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the smallest id (nulls last)."""
    rank = struct(isnull("doc_id").alias("no_id"), "doc_id", row_key().alias("key"))
    hashed = stage_to_scratch(
        _with_simhash(docs, shingle_words).select(rank.alias("rank"), "fingerprint")
    )
    summary = _summarise_components(hashed, "rank", max_distance)
    key_col = temp_column_name()
    release_materialized(hashed)
    canonical_keys = summary.filter("own_first = first").select(
        col("first.key").alias(key_col)
    )
    canonical_docs = docs.withColumn(key_col, row_key()).join(
        canonical_keys, key_col, "left_semi"
    )
    return canonical_docs.dropDuplicates([key_col]).drop(key_col)


def hamming_components(
    fingerprints: DataFrame, max_distance: int, page_size: int = PAGE_LEAVES
) -> DataFrame:
    """Return the connected components of distinct ``fingerprint`` values as (``node``, ``root``).

    The root is the smallest fingerprint in its component and has no row of its own.
    """
    if not 0 <= max_distance < 32:
        raise ValueError(f"max_distance must lie between 0 and 31, not {max_distance}")
    masks = _agreement_masks(fingerprints.count(), max_distance, page_size)
    leaves = fingerprints.select(
        "fingerprint", explode(long_array(masks)).alias("mask")
    )
    leaves = leaves.withColumn("trie", col("fingerprint").bitwiseAND(col("mask")))
    ordered = sort_array(collect_list(struct("position", "fingerprint")))["fingerprint"]
    pages = stage_to_scratch(
        with_position(leaves, ["mask", "trie", "fingerprint"])
        .groupBy("mask", expr(f"position div {page_size}").alias("page"))
        .agg(
            F.min("trie").alias("first"),
            F.max("trie").alias("last"),
            ordered.alias("leaves"),
        )
    )
    later_pages = pages.selectExpr(
        "mask", "first as last", "page as later_page", "leaves as later"
    )
    cross_page_pairs = pages.join(later_pages, ["mask", "last"]).filter(
        "page < later_page"
    )
    page_pairs = pages.unionByName(cross_page_pairs, allowMissingColumns=True)
    page_pairs = repartition_evenly(page_pairs, "mask", "page", "later_page")
    edges = page_pairs.mapInArrow(
        partial(_join_pages, max_distance), "one bigint, other bigint"
    )
    components = connected_components(edges)
    release_materialized(pages)
    return components


def _shingles(text: bytes, length: int) -> Iterator[Iterator[bytes]]:
    words, has_full_shingle = [], False
    for chunk in iter_text_chunks(text):
        words = words[max(len(words) - length + 1, 0) :] + chunk.lower().split()
        has_full_shingle |= len(words) >= length
        yield map(
            b" ".join, zip(*(words[shift:] for shift in range(length)), strict=False)
        )
    if words and not has_full_shingle:
        yield iter([b" ".join(words)])


def _with_simhash(docs: DataFrame, shingle_words: int) -> DataFrame:
    return with_fields(
        docs,
        "fingerprint bigint",
        lambda text: (simhash(text, shingle_words),),
        text_bytes(),
    )


def _summarise_components(
    fingerprints: DataFrame, rank_col: str, max_distance: int
) -> DataFrame:
    """Return each fingerprint's row count, its minimum ``rank_col`` and its component's minimum."""
    stats = stage_to_scratch(
        fingerprints.groupBy("fingerprint").agg(
            F.count("*").alias("copies"), F.min(rank_col).alias("own_first")
        )
    )
    roots = hamming_components(stats, max_distance).withColumnRenamed(
        "node", "fingerprint"
    )
    with_roots = stats.join(roots, "fingerprint", "left")
    with_roots = stage_to_scratch(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    components = with_roots.groupBy("root").agg(
        F.count("*").alias("members"), F.min("own_first").alias("first")
    )
    components = stage_to_scratch(components.filter("members > 1"))
    component_min = coalesce("first", "own_first").alias("first")
    summary = skew_aware_join(with_roots, components, "root", "members", "left")
    summary = stage_to_scratch(
        summary.select("fingerprint", "copies", "own_first", component_min)
    )
    release_materialized(stats, with_roots, components)
    return summary


def _agreement_masks(
    n_fingerprints: int, max_distance: int, page_size: int
) -> list[int]:
    """Build signed bit masks such that any two matching fingerprints are equal under at least one.

    With ``max_distance + n`` blocks, at least n are identical. A larger n gives more, smaller
    tries, so use the smallest n for which a trie of uniformly distributed fingerprints fits a page.
    """
    n_matching_blocks = next(
        n
        for n in count(1)
        if n_fingerprints <= page_size << (64 * n // (max_distance + n))
    )
    blocks = np.array_split(np.arange(64), max_distance + n_matching_blocks)
    block_masks = [sum(1 << int(bit) for bit in block) for block in blocks]
    masks = [sum(subset) for subset in combinations(block_masks, n_matching_blocks)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _join_pages(
    budget: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Self-join each page, or join its last trie with that trie's leaves in a later page."""
    for batch in batches:
        for mask, page, later_page in zip(
            *batch.select(["mask", "leaves", "later"]), strict=True
        ):
            leaves = page.values.to_numpy()
            trie_keys = leaves & mask.as_py()
            if later_page.is_valid:
                leaves = leaves[trie_keys == trie_keys[-1]]
                right = later_page.values.to_numpy()
                starts = np.array([0, len(leaves)])
                leaves = np.append(leaves, right[right & mask.as_py() == trie_keys[-1]])
                trie = Trie.over(leaves.view(np.uint64), starts)
                groups = trie.group_leaves(np.array([0]), np.array([1]), budget)
            else:
                trie = Trie.over(
                    leaves.view(np.uint64), np.flatnonzero(run_start_mask(trie_keys))
                )
                groups = trie.group_leaves(*trie.sibling_pairs(), budget)
            non_root = groups != np.arange(len(leaves))
            yield pa.record_batch(
                {"one": leaves[non_root], "other": leaves[groups[non_root]]}
            )
