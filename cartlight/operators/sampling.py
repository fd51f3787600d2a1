"""Seeded sampling and splitting with exact sizes.

Each row gets a seeded hash of its values (``_ticket``), and a sample of n rows consists of those
with the n smallest hashes. The cutoff is found from a histogram of hash prefixes, so the table is
never sorted, and the result does not depend on row order or file layout.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnull,
    least,
    lit,
    sequence,
    shiftright,
    spark_partition_id,
    when,
)

from cartlight.functions.columns import seeded_hash
from cartlight.operators import sharding
from cartlight.sources.scratch import release_materialized, materialize

DEFAULT_SEED = 42
SPLITS = ("train", "val", "test")

PREFIX_BITS = 12
MAX_FETCHED_TICKETS = 100_000
COPIES_PER_CHUNK = 100_000
# Skew detection samples about this many copies of a row whose duplicates would fill one task.
_MIN_SAMPLE_HITS = 100


@dataclass(frozen=True)
class SplitSettings:
    """The ``fraction`` of rows to sample, and the validation and test fractions of that sample."""

    fraction: float = 1.0
    val_fraction: float = 0.1
    test_fraction: float = 0.1
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        validate_fraction(self.fraction)
        for name in ("val_fraction", "test_fraction"):
            if not 0 <= getattr(self, name) < 0.5:
                raise ValueError(f"{name} must be at least 0 and below 0.5")


def validate_fraction(fraction: float) -> None:
    """Raise ``ValueError`` unless ``fraction`` is in (0, 1]."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be above 0 and at most 1")


def sample_fraction(
    df: DataFrame, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``fraction`` of the rows without replacement, rounding to the nearest row count."""
    validate_fraction(fraction)
    if fraction == 1:
        return df
    order = RandomOrder(df, seed, "sample")
    return order.first(round(_share(order.size, fraction)))


def split_rows(df: DataFrame, settings: SplitSettings = SplitSettings()) -> DataFrame:
    """Sample rows and add ``split``: 'test', 'val' or 'train'. Holdout sizes are rounded down."""
    order = RandomOrder(df, settings.seed, "split")
    n = round(_share(order.size, settings.fraction))
    n_test = int(_share(n, settings.test_fraction))
    n_val = int(_share(n, settings.val_fraction))
    is_test, is_held_out, is_sampled = order.among_first([n_test, n_test + n_val, n])
    split = when(is_test, "test").when(is_held_out, "val").otherwise("train")
    return order.tickets.filter(is_sampled).select(*df.columns, split.alias("split"))


class _PrefixPosition(NamedTuple):
    """A target hash's zero-based offset (``place``) among the ``rows`` hashes with ``prefix``."""

    prefix: int
    place: int
    rows: int


class RandomOrder:
    """A seeded random ordering of a table's ``size`` rows. Duplicates count as separate rows."""

    def __init__(self, df: DataFrame, seed: int, salt: str):
        self._columns = df.columns
        # Spark's hashes skip nulls, so null flags distinguish (null, 1) from (1, null).
        hash_inputs = [*df.columns, *(isnull(name) for name in df.columns), "_copy"]
        self.tickets = number_duplicates(df).select(
            *df.columns,
            seeded_hash(seed, salt, *hash_inputs).alias("_ticket"),
            seeded_hash(seed, f"{salt} tie", *hash_inputs).alias("_tie"),
        )
        self._prefix_counts = _count_prefixes(self.tickets, 64 - PREFIX_BITS)
        self.size = sum(count for _, count in self._prefix_counts)

    def first(self, n: int) -> DataFrame:
        """Return a uniform sample of ``n`` rows, or all rows if there are fewer."""
        return self.tickets.filter(self.among_first([n])[0]).select(*self._columns)

    def among_first(self, sizes: Sequence[int]) -> list[Column]:
        """For each size n, return a predicate on ``tickets`` matching exactly the first n rows."""
        cutoff_ranks = sorted({size for size in sizes if 0 < size < self.size})
        row_hash = col("_ticket")
        conditions = {
            size: (row_hash < cutoff) | ((row_hash == cutoff) & (col("_tie") < tie))
            for size, (cutoff, tie) in zip(
                cutoff_ranks, self._tickets_at(cutoff_ranks), strict=True
            )
        }
        return [conditions.get(size, lit(size > 0)) for size in sizes]

    def _tickets_at(self, ranks: Sequence[int]) -> list[tuple[int, int]]:
        """Return the (hash, tiebreaker) at each zero-based rank, using radix selection.

        Each target's prefix is extended until few enough rows match to collect on the driver.
        """
        if not ranks:
            return []
        shift = 64 - PREFIX_BITS
        positions = [_locate_position(self._prefix_counts, rank) for rank in ranks]
        while shift and max(pos.rows for pos in positions) > MAX_FETCHED_TICKETS:
            step = min(shift, PREFIX_BITS)
            counts = _count_prefixes(self._around(positions, shift), shift - step)
            positions = [
                _locate_position(
                    (entry for entry in counts if entry[0] >> step == pos.prefix),
                    pos.place,
                )
                for pos in positions
            ]
            shift -= step
        hashes = sorted(
            self._around(positions, shift).select("_ticket", "_tie").collect()
        )
        return [
            [row for row in hashes if row[0] >> shift == pos.prefix][pos.place]
            for pos in positions
        ]

    def _around(self, positions: Sequence[_PrefixPosition], shift: int) -> DataFrame:
        prefix = shiftright("_ticket", shift)
        return self.tickets.filter(prefix.isin([pos.prefix for pos in positions]))


def _share(n: int, fraction: float) -> Fraction:
    """Multiply ``n`` by ``fraction`` exactly, so 0.29 of 100 is 29 rather than 28.999."""
    return n * Fraction(str(fraction))


def _count_prefixes(hashed_df: DataFrame, shift: int) -> list[tuple[int, int]]:
    return sorted(hashed_df.groupBy(shiftright("_ticket", shift)).count().collect())


def _locate_position(
    prefix_counts: Iterable[tuple[int, int]], place: int
) -> _PrefixPosition:
    for prefix, count in prefix_counts:
        if place < count:
            return _PrefixPosition(prefix, place, count)
        place -= count
    raise IndexError("the table has fewer rows than when it was counted")


def number_duplicates(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Number identical rows from 1 in ``_copy``, spreading heavily duplicated rows across tasks.

    If ``n_rows`` is not given, the input is materialized and counted first.
    """
    if n_rows is None:
        materialized = materialize(df)
        numbered = number_duplicates(materialized, materialized.count())
        release_materialized(materialized)
        return numbered
    counts = materialize(_count_duplicates(df, n_rows))
    is_small = col("_copies") <= COPIES_PER_CHUNK
    one = lit(1).cast("long")
    starts = explode(sequence(one, "_copies", one * COPIES_PER_CHUNK))
    skewed = (
        counts.filter(~is_small)
        .withColumn("_first", starts)
        .repartition(*df.columns, "_first")
    )
    chunks = counts.filter(is_small).withColumn("_first", one).unionByName(skewed)
    chunk_end = least("_copies", col("_first") + (COPIES_PER_CHUNK - 1))
    return chunks.select(
        *df.columns, explode(sequence("_first", chunk_end)).alias("_copy")
    )


def _count_duplicates(df: DataFrame, n_rows: int) -> DataFrame:
    """Count each distinct row's occurrences as ``_copies``, bounding the rows per task.

    Aggregating in the scan stage would hold every distinct row of a highly compressed file in
    memory.
    """
    columns = df.columns
    copies = F.count("*").alias("_copies")
    if n_rows <= sharding.ROWS_PER_TASK:
        return df.groupBy(*columns).agg(copies)
    n_partitions = sharding.tasks_for_rows(df.sparkSession, n_rows)
    sample = df.sample(_MIN_SAMPLE_HITS / sharding.ROWS_PER_TASK, DEFAULT_SEED).groupBy(
        *columns
    )
    if not sample.agg(copies).filter(col("_copies") > _MIN_SAMPLE_HITS).isEmpty():
        # One row's duplicates would overload a task, so salt by input partition and pre-aggregate.
        salted = df.withColumn("_origin", spark_partition_id())
        df = (
            salted.repartition(n_partitions, *salted.columns)
            .groupBy(*salted.columns)
            .agg(copies)
        )
        copies = F.sum("_copies").alias("_copies")
    return df.repartition(n_partitions, *columns).groupBy(*columns).agg(copies)
