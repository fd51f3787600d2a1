"""Lookup joins for tables with heavily skewed join keys."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, desc, shiftright

from cartlight.sources.scratch import materialize

HOT_KEYS = 1_024

# Pruning buckets keys into cells of 2**CELL_BITS values, merged into at most MAX_RANGES ranges.
CELL_BITS = 10
MAX_CELLS = 1 << 18
MAX_RANGES = 64


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    frequency_col: str | None = None,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join ``df`` to ``lookup``, which has one row per ``key``.

    The ``HOT_KEYS`` most frequent keys use a broadcast join to avoid a shuffle, so every shuffled
    key accounts for under 0.1% of the rows. Key frequencies are computed from ``df`` unless
    ``frequency_col`` names a column of ``lookup`` that already provides them. Both inputs are
    scanned more than once and should be materialized.
    """
    if frequency_col:
        hot_lookup = lookup.orderBy(desc(frequency_col), key).limit(HOT_KEYS)
    else:
        key_counts = df.groupBy(key).agg(count("*").alias("_rows"))
        hot_keys = materialize(
            key_counts.orderBy(desc("_rows"), key).limit(HOT_KEYS).select(key)
        )
        matched = lookup.join(broadcast(hot_keys), key, "left_semi")
        hot_lookup = hot_keys.join(broadcast(matched), key, how)
    hot_lookup = broadcast(hot_lookup.withColumnRenamed(key, "_hot"))
    is_hot = col(key).eqNullSafe(col("_hot"))
    non_hot_joined = df.join(hot_lookup, is_hot, "left_anti").join(lookup, key, how)
    return non_hot_joined.unionByName(df.join(hot_lookup, is_hot).drop("_hot"))


def prune_by_key_ranges(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to ranges of the integer ``key`` that cover the values in ``keys``.

    The range predicates are pushed down, so a table sorted by the key is read only in the pages
    around the requested keys. Pruning is skipped as not worthwhile at ``MAX_CELLS`` cells or more.
    """
    cell = shiftright(col(key).cast("bigint"), CELL_BITS).alias("cell")
    cells = keys.select(cell).dropna().distinct().orderBy("cell").limit(MAX_CELLS)
    cells = cells.toArrow()["cell"].to_numpy()
    if len(cells) == MAX_CELLS:
        return df
    widest_gaps = np.sort(np.argsort(-np.diff(cells))[: MAX_RANGES - 1])
    predicates = [
        f"{key} between {int(group[0]) << CELL_BITS} and {(int(group[-1]) + 1 << CELL_BITS) - 1}"
        for group in np.split(cells, widest_gaps + 1)
        if len(group)
    ]
    return df.filter(" or ".join(predicates) or "false")
