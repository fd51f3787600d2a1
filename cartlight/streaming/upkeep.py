"""Shared streaming utilities: file sources, deduplication and the upsert sink.

A job's ``out_dir`` holds its ``table`` and its ``checkpoint``. Each micro-batch is committed with
its batch ID as the table revision, so a batch replayed after a restart is not applied twice.
No job sets a watermark, because late data must never be dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartlight.sources.keyed_table import KeyedTable
from cartlight.sources.schemas import SCHEMAS
from cartlight.sources.tables import Tables

# At Spark's default Arrow batch size, a task aggregates up to 640,000 rows at a time.
ARROW_BATCHES_PER_CHUNK = 64
# By default Spark ignores files over a week older than the newest, which could drop late files.
MAX_FILE_AGE = "36500d"
POLL_INTERVAL_SECONDS = 5


@dataclass(frozen=True)
class StreamingTableJob:
    """A running query, its output table, and an optional upstream query that writes its input."""

    query: StreamingQuery
    table: KeyedTable
    feeder: StreamingQuery | None = None

    def wait(self) -> DataFrame:
        """Wait for the query to terminate and return the table. Raise if either query fails."""
        try:
            while not self.query.awaitTermination(POLL_INTERVAL_SECONDS):
                if self.feeder and (failure := self.feeder.exception()):
                    raise failure
        finally:
            self.stop()
        return self.table.read()

    def stop(self) -> None:
        """Stop the queries. A restart with the same ``out_dir`` resumes from the checkpoint."""
        for query in filter(None, (self.feeder, self.query)):
            query.stop()


def read_stream(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the ``<table>.parquet`` file or directory as a stream with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Spark treats a plain path as a directory. A glob pattern can also match a single file.
    path = Tables(spark, data_dir).path(table, ("parquet",))
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def sum_within_partitions(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compute stateless partial sums of the non-key columns by ``key`` within each partition.

    Stateful streaming joins and deduplication shuffle every row by key, and AQE does not apply.
    Map-side pre-aggregation prevents a hot key from overloading a single task.
    """
    key = list(key)
    value_columns = [name for name in stream.columns if name not in key]

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, ARROW_BATCHES_PER_CHUNK):
            groups = pa.Table.from_batches(chunk).group_by(key, use_threads=False)
            sums = groups.aggregate([(name, "sum") for name in value_columns])
            yield from sums.rename_columns([*key, *value_columns]).to_batches()

    return stream.mapInArrow(sum_batches, stream.select(*key, *value_columns).schema)


def deduplicate_stream(stream: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Drop duplicates however late they arrive. Only ``key``, if given, is kept in state."""
    return sum_within_partitions(stream, stream.columns).dropDuplicates(key)


def start(
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    out_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query with trigger interval ``every``, or else ``availableNow``."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(apply_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{out_dir}/checkpoint").start()


def upsert_streaming_aggregate(
    aggregate: DataFrame, key: Sequence[str], out_dir: str, every: str | None = None
) -> StreamingTableJob:
    """Upsert the changed rows of a streaming aggregate into the output table."""
    table = KeyedTable(
        aggregate.sparkSession, f"{out_dir}/table", aggregate.schema, key
    )
    return upsert_transformed_batches(
        aggregate, lambda batch_df: batch_df, table, out_dir, every
    )


def upsert_transformed_batches(
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    table: KeyedTable,
    out_dir: str,
    every: str | None = None,
) -> StreamingTableJob:
    """Transform and upsert each micro-batch. ``transform`` must read its input exactly once."""

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # Spark commits state only when a batch is consumed, so replays must be read too.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(transform(batch_df), batch_id)

    return StreamingTableJob(start(stream, apply_batch, out_dir, every), table)
