"""Intermediate tables in the cluster's shared checkpoint directory.

Results reused by several steps are written to storage rather than cached. This survives executor
loss, truncates the lineage, and gives the optimizer accurate size statistics.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from cartlight.sources.files import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Embedding values rarely repeat, so dictionary encoding only adds overhead.
_EMBEDDING_WRITE_OPTIONS = {"parquet.enable.dictionary#embedding.list.element": "false"}

_own_folders: dict[str, str] = {}
_local_folders: list[str] = []


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    if not _local_folders:
        _local_folders.append(tempfile.mkdtemp(prefix="cartlight-"))
        atexit.register(shutil.rmtree, _local_folders[-1], ignore_errors=True)
    return f"file://{_local_folders[0]}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this process's scratch directory."""
    root_dir = _get_scratch_root(spark)
    process_dir = _own_folders.setdefault(
        root_dir, f"{root_dir}/cartlight-{uuid.uuid4().hex}"
    )
    return f"{process_dir}/{label}-{uuid.uuid4().hex[:12]}"


def release_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directories, invalidating any DataFrames that read them."""
    while _own_folders:
        file_system, process_dir = resolve_hadoop_path(spark, _own_folders.popitem()[1])
        file_system.delete(process_dir, True)


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    codec: str | None = None,
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back."""
    rows.write.options(**_EMBEDDING_WRITE_OPTIONS).parquet(
        path, "overwrite", partition_by, codec
    )
    written = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return written.select(*rows.columns) if partition_by else written


def write_part(rows: DataFrame, path: str, partition_by: str, is_first: bool) -> None:
    """Append ``rows`` to the Parquet table at ``path``, or overwrite it if ``is_first``."""
    mode = "overwrite" if is_first else "append"
    rows.write.options(**_EMBEDDING_WRITE_OPTIONS).parquet(path, mode, partition_by)


def materialize(rows: DataFrame, codec: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back to avoid recomputation."""
    path = new_scratch_path(rows.sparkSession, "table")
    table = write_table(rows, path, codec=codec)
    table.scratch_path = path
    return table


def release_materialized(*tables: DataFrame) -> None:
    """Delete ``materialize`` results that are no longer needed. Other DataFrames are ignored."""
    for table in tables:
        if path := vars(table).pop("scratch_path", None):
            file_system, table_dir = resolve_hadoop_path(table.sparkSession, path)
            file_system.delete(table_dir, True)
