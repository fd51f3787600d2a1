"""Partition tables into shards small enough for one task to process in memory with NumPy."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    lit,
    pmod,
    xxhash64,
)

from cartlight.functions.columns import ColumnOrName
from cartlight.sources.scratch import materialize

MAX_SHARD_ROWS = 250_000
MIN_SHARD_ROWS = 2_048
# Shard counts are multiples of this, like typical core counts, to avoid a mostly idle last wave.
SHARDS_PER_WAVE = 8
# Shuffle overhead is quadratic in the task count, so shards beyond this limit share tasks.
MAX_TASKS = 1 << 15
MAX_BROADCAST_KEYS = 1_000_000
# A task can sort or group this many narrow numeric rows in a few hundred MB without spilling.
ROWS_PER_TASK = 1_500_000


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for CPU-bound work, regardless of data size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def tasks_for_rows(spark: SparkSession, n_rows: int) -> int:
    """Return the number of tasks to use for sorting or grouping ``n_rows`` narrow rows.

    Narrow rows compress to a few bytes, so Spark's size-based partitions hold far too many of them.
    """
    min_tasks = math.ceil(n_rows / ROWS_PER_TASK)
    return min(max(min_tasks, spark.sparkContext.defaultParallelism), MAX_TASKS)


def repartition_by_row_count(rows: DataFrame, n_rows: int, *key: str) -> DataFrame:
    """Repartition by ``key`` if the estimated ``n_rows`` is too many for one task to sort or group.

    Otherwise Spark runs partial aggregation on the scan or join partitions, however large they are.
    """
    if n_rows <= ROWS_PER_TASK:
        return rows
    return rows.repartition(tasks_for_rows(rows.sparkSession, n_rows), *key)


def repartition_evenly(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition ``rows`` evenly into ``task_count`` partitions, regardless of data size.

    Spark optimizes away a repartition on the shuffle key of an upstream join. Adaptive execution
    may then broadcast that join and leave a single task, so partition by a hash of the key instead.
    """
    return rows.repartition(task_count(rows.sparkSession), xxhash64(*key))


def shard_count(rows: int) -> int:
    """Choose a shard count from a row count, for work whose result is independent of sharding."""
    min_shards = max(math.ceil(rows / MAX_SHARD_ROWS), 1)
    rounded = math.ceil(min_shards / SHARDS_PER_WAVE) * SHARDS_PER_WAVE
    return max(min_shards, min(rounded, rows // MIN_SHARD_ROWS))


def default_shard(key: ColumnOrName, shards: int) -> Column:
    """Return the hash-based shard ID for ``key``, before any salting."""
    return pmod(xxhash64(key), lit(shards)).cast("int")


def with_shard(
    rows: DataFrame, key: str, n_rows: int, shards: int | None = None
) -> DataFrame:
    """Assign each row a ``shard`` by ``key``, and flag the rows of salted keys with ``is_split``.

    A hot key, one with more than half a shard's rows, is salted across shards by a hash of the full
    row. There are at most twice as many hot keys as shards; this bound decides whether they are
    broadcast.
    """
    shards = shards or shard_count(n_rows)
    rows_per_salt = math.ceil(n_rows / shards / 2) or 1
    hot_keys = (
        rows.groupBy(key)
        .agg(ceil(count("*") / rows_per_salt).alias("_pieces"))
        .filter("_pieces > 1")
    )
    hot_keys = (
        broadcast(hot_keys)
        if 2 * shards <= MAX_BROADCAST_KEYS
        else materialize(hot_keys)
    )
    salt = coalesce(pmod(xxhash64(*rows.columns), "_pieces"), lit(0))
    return rows.join(hot_keys, key, "left").select(
        *rows.columns,
        ((default_shard(key, shards) + salt) % shards).cast("int").alias("shard"),
        col("_pieces").isNotNull().alias("is_split"),
    )


def by_shard(rows: DataFrame, shards: int) -> GroupedData:
    """Group ``rows`` by ``shard``, distributing the shards evenly across partitions."""
    return _repartition_by_shard(rows, shards).groupBy("shard")


@contextmanager
def held_by_shard(rows: DataFrame, shards: int) -> Iterator[GroupedData]:
    """Group like ``by_shard``, but cache the shards so that repeated passes shuffle only once.

    ``rows`` should be materialized, since Spark recomputes a lost executor's shards from it.
    """
    cached = _repartition_by_shard(rows, shards).sortWithinPartitions("shard").persist()
    try:
        # The planner only uses a cache's partitioning once the cache is populated.
        cached.count()
        yield cached.groupBy("shard")
    finally:
        cached.unpersist()


def _repartition_by_shard(rows: DataFrame, shards: int) -> DataFrame:
    return rows.repartitionById(min(shards, MAX_TASKS), "shard")
