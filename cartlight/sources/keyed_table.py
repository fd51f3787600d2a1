"""A Parquet table that supports atomic, idempotent upserts."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructField, StructType

from cartlight.sources.files import folder_size, publish, read_json, remove, write_json
from cartlight.sources.schemas import LONG
from cartlight.sources.tables import create_small_dataframe

MAX_LIVE_REVISIONS = 16


class KeyedTable:
    """A merge-on-read table with a unique ``key``, updated in numbered revisions.

    A revision writes only its own rows, claims its number by renaming its staging directory, and is
    committed once the ``_revisions.json`` manifest lists it, so a failed write has no effect.
    Duplicate revision numbers are rejected, which makes a replayed micro-batch a no-op and lets a
    concurrent writer detect the conflict.

    Reads return the latest row per key or, if ``merge`` is given, those aggregates over all of the
    key's rows, such as summed counts. Merged rows that fail the ``keep`` predicate are dropped.
    Either way, upsert cost scales with the batch size rather than the table size. Revisions are
    compacted periodically, and a writer deletes its own revisions that an earlier commit compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        key: Sequence[str],
        merge: Sequence[Column] = (),
        keep: str = "true",
    ):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        value_columns = [name for name in self.schema.names if name not in key]
        self._merge = merge or [
            max_by(name, "revision").alias(name) for name in value_columns
        ]
        self._keep = keep
        self._written: set[int] = set()

    @property
    def revision(self) -> int | None:
        """The latest revision number, or None if nothing has been committed."""
        return max(self._live(), default=None)

    def has(self, revision: int) -> bool:
        """Return whether ``revision`` or a later one has been committed."""
        return any(rev >= revision for rev in self._live())

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return a snapshot, optionally filtered to ``keys``, still valid after the next commit."""
        revisions = self._live()
        df = self._scan(revisions)
        if keys is not None:
            df = df.join(keys.select(*self.key).distinct(), self.key, "left_semi")
        return (self._one_per_key(df) if len(revisions) > 1 else df).select(
            *self.schema.names
        )

    def upsert(self, df: DataFrame, revision: int) -> bool:
        """Insert new keys and merge existing ones from ``df``, which must have one row per key.

        Returns False without applying ``df`` if ``revision`` was already claimed.
        """
        retained = self._live()
        if len(retained) >= MAX_LIVE_REVISIONS:
            start = self._fold_start(retained)
            updates = df.to(self.schema).withColumn("revision", lit(revision))
            df = self._one_per_key(self._scan(retained[start:]).unionByName(updates))
            df = df.sort(*self.key)
            retained = retained[:start]
        return self._commit(df, revision, retained)

    def replace(self, df: DataFrame, revision: int) -> bool:
        """Overwrite the table with ``df``, unless ``revision`` was already claimed."""
        return self._commit(df, revision, [])

    def _one_per_key(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.key).agg(*self._merge).filter(self._keep)

    def _fold_start(self, revisions: list[int]) -> int:
        """Return the index of the first revision to compact.

        To limit write amplification, pick the first revision that is no larger than all later ones
        combined, falling back to the latest.
        """
        sizes = [folder_size(self.spark, self._path(rev)) for rev in revisions]
        candidates = (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :]))
        return next(candidates, len(revisions) - 1)

    def _live(self) -> list[int]:
        return read_json(self.spark, f"{self.folder}/_revisions.json") or []

    def _path(self, revision: int) -> str:
        return f"{self.folder}/revision={revision}"

    def _scan(self, revisions: list[int]) -> DataFrame:
        schema = StructType([*self.schema, StructField("revision", LONG)])
        if not revisions:
            return create_small_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        return reader.parquet(*map(self._path, revisions))

    def _commit(self, df: DataFrame, revision: int, retained: list[int]) -> bool:
        if self.has(revision):
            return False
        staging_path = f"{self.folder}/draft-{uuid.uuid4().hex}"
        df.to(self.schema).write.parquet(staging_path)
        write_json(self.spark, f"{staging_path}/_revisions.json", [*retained, revision])
        obsolete = self._written - set(self._live())
        published = publish(self.spark, staging_path, self._path(revision))
        if not self.has(revision):
            # The writer that claimed this revision may have failed before updating the manifest.
            manifest = read_json(self.spark, f"{self._path(revision)}/_revisions.json")
            write_json(self.spark, f"{self.folder}/_revisions.json", manifest)
        for rev in obsolete:
            remove(self.spark, self._path(rev))
        self._written = self._written - obsolete | ({revision} if published else set())
        return published


class AppendOnlyTable(KeyedTable):
    """A keyed table whose writer never repeats a key, so reading it needs no shuffle."""

    def _one_per_key(self, df: DataFrame) -> DataFrame:
        return df
