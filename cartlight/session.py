"""Spark session setup and concurrent execution of independent jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

MAX_CONCURRENT_STEPS = 6

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Epochs, sweeps and micro-batches reuse query plans, so cache more of the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Joins on user, product or order keys rely on adaptive query execution (AQE) to handle skew.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A shuffled hash join avoids sorting order lines when every orders partition is small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Narrow id-only rows compress to a few bytes, so split even small files and shuffles.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "512k",
    # Avoid a per-task sort when writing tables with few partitions, such as the dataset splits.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Cap the Arrow batch size to bound Python worker memory on wide rows.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Streaming state grows with users and requests, so store it on disk instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Unlike the INT96 default, this type has the statistics needed for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and the cluster config override ``SQL_DEFAULTS``."""
    builder = SparkSession.builder.appName("cartlight")
    builder = builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_defaults(spark)
    return spark


def set_defaults(spark: SparkSession) -> None:
    """Apply each entry in ``SQL_DEFAULTS`` that is not already set on the session."""
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def session_without_aqe(spark: SparkSession) -> SparkSession:
    """Return a new session with the same settings but adaptive query execution (AQE) disabled.

    For a long chain of short stages with fixed partitioning, replanning only adds latency.
    """
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        # A later builder call may have added cluster-level configs, which a session cannot modify.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    new_session.conf.set("spark.sql.adaptive.enabled", "false")
    return new_session


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that small stages do not leave executors idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
