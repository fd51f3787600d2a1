"""Helpers for reading corpus tables, staging intermediate results and computing row keys."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    crc32,
    format_string,
    lit,
    sha2,
    substring,
    unhex,
)

from cartlight.sources.scratch import materialize
from cartlight.sources.tables import Tables

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` Parquet table from ``data_dir``."""
    return spark.read.parquet(Tables(spark, data_dir).path(table, ("parquet",)))


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def stage_to_scratch(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory with zstd and clean up its shuffle files.

    Shuffled text is as large as the corpus, and Spark would otherwise keep it on disk until the
    next garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF, None)
    conf.set(_SHUFFLE_CLEANUP_CONF, previous_value or "true")
    try:
        return materialize(df, codec="zstd")
    finally:
        if previous_value is None:
            conf.unset(_SHUFFLE_CLEANUP_CONF)


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column), lit("")).cast("binary")


def digest(data: Column) -> Column:
    """Hash ``data`` with SHA-256 truncated to 128 bits: cheap to shuffle, unlikely to collide."""
    return substring(unhex(sha2(data, 256)), 1, 16)


def row_key() -> Column:
    """Hash the id and text into a key that identifies a document despite null or duplicate ids."""
    return digest(concat(format_string("%s:", "doc_id").cast("binary"), text_bytes()))


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``crc32(str(doc_id)) % n_folds`` equals ``fold``. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
