"""File and JSON metadata helpers for any file system that Spark can write to."""

from __future__ import annotations

import json
import uuid
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, target = resolve_hadoop_path(spark, path)
    return file_system.exists(target)


def folder_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    file_system, target = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(target).getLength()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write JSON to a temporary file and rename it, so readers never see a partial write."""
    file_system, target = resolve_hadoop_path(spark, path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    temp_path = hadoop.Path(target.getParent(), f".draft-{uuid.uuid4().hex}")
    stream = file_system.create(temp_path)
    try:
        stream.write(json.dumps(document, indent=2).encode() + b"\n")
    finally:
        stream.close()
    _rename(spark, file_system, temp_path, target, "OVERWRITE")


def publish(spark: SparkSession, staging_path: str, path: str) -> bool:
    """Rename the caller's staging directory to ``path``. Return False if ``path`` already exists.

    Exactly one of several concurrent writers succeeds. The others' staging directories are deleted.
    """
    file_system, target = resolve_hadoop_path(spark, path)
    file_system.mkdirs(target.getParent())
    try:
        _rename(
            spark,
            file_system,
            resolve_hadoop_path(spark, staging_path)[1],
            target,
            "NONE",
        )
    except Py4JJavaError:
        if not file_system.exists(target):
            raise
        remove(spark, staging_path)
        return False
    return True


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on directories that the caller wrote."""
    file_system, target = resolve_hadoop_path(spark, path)
    file_system.delete(target, True)


def read_json(spark: SparkSession, path: str) -> Any | None:
    """Parse the JSON file at ``path``, or return None if it does not exist."""
    file_system, target = resolve_hadoop_path(spark, path)
    if not file_system.exists(target):
        return None
    stream = file_system.open(target)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _rename(
    spark: SparkSession, file_system: Any, source: Any, target: Any, option: str
) -> None:
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = getattr(hadoop.Options.Rename, option)
    context = hadoop.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    context.rename(
        file_system.makeQualified(source), file_system.makeQualified(target), options
    )
