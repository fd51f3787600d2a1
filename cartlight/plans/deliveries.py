"""Incrementally update stored purchase counts as export files are delivered.

New data is detected by file rather than by load time, so a delivery may be late, partial or reuse
earlier timestamps. Each revision of the counts has a file manifest (ledger) of the files it covers.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    least,
    lit,
    timestamp_micros,
    when,
)

from cartlight.errors import MissingColumnError
from cartlight.operators.purchases import PAIR, count_purchases, join_purchases
from cartlight.sources.keyed_table import KeyedTable
from cartlight.sources.scratch import materialize, new_scratch_path, write_table
from cartlight.sources.tables import Tables

_MICROS_PER_HOUR = 3_600_000_000
_FILE_METADATA_COLUMNS = ["file_path", "file_size", "file_modification_time"]


class StoredCounts:
    """Purchase counts stored in ``table_dir``. Requires a single writer and file-based inputs."""

    def __init__(
        self, table_dir: str, orders: DataFrame, line_tables: Sequence[DataFrame]
    ):
        spark = orders.sparkSession
        schema = "user_id bigint, product_id bigint, purchases bigint"
        purchase_sum = F.sum("purchases").alias("purchases")
        self.table = KeyedTable(spark, table_dir, schema, PAIR, [purchase_sum])
        self._orders = _with_file_metadata(orders)
        self._lines = reduce(
            DataFrame.unionByName, map(_with_file_metadata, line_tables)
        )
        self._files = materialize(
            _build_file_manifest(self._orders, True).union(
                _build_file_manifest(self._lines, False)
            )
        )
        n_null_timestamps, path, self.latest_order = self._files.selectExpr(
            "max(undated)",
            "max_by(file_path, undated)",
            "coalesce(max(if(has_orders, covered_until, null)), 0)",
        ).first()
        if n_null_timestamps:
            raise MissingColumnError(
                f"{n_null_timestamps} rows have no loaded_at in {path}"
            )

    def start(self, cutoff_micros: int) -> None:
        """Initialize counts from purchases whose line and order were loaded by the cutoff."""
        is_loaded = _is_loaded_as_of(cutoff_micros)
        counts = count_purchases(
            self._orders.filter(is_loaded), self._lines.filter(is_loaded)
        )
        watermark = least("covered_until", lit(cutoff_micros))
        write_table(
            self._files.withColumn("covered_until", watermark), self._ledger_path(0)
        )
        self.table.replace(counts, 0)

    def merge(self) -> None:
        """Upsert counts for every purchase whose line or order has not been processed yet.

        Merging is idempotent. If a processed file has been rewritten or removed, its previous
        contents are unknown, so the counts are fully recomputed.
        """
        revision = self.table.revision + 1
        manifest = self.table.spark.read.parquet(self._ledger_path(revision - 1))
        files_unchanged = manifest.join(
            self._files, _FILE_METADATA_COLUMNS, "left_anti"
        ).isEmpty()
        watermarks = manifest.select(
            *_FILE_METADATA_COLUMNS, col("covered_until").alias("merged_until")
        )
        pending_files = (
            self._files.join(watermarks, _FILE_METADATA_COLUMNS, "left")
            .filter("merged_until is distinct from covered_until")
            .groupBy("merged_until")
            .agg(collect_list("file_path"))
            .collect()
        )
        if files_unchanged and not pending_files:
            return
        write_table(self._files, self._ledger_path(revision))
        if not files_unchanged:
            self.table.replace(count_purchases(self._orders, self._lines), revision)
            return

        is_new = lit(False)
        for watermark, paths in pending_files:
            in_files = col("file_path").isin(paths)
            is_new |= (
                in_files
                if watermark is None
                else in_files & ~_is_loaded_as_of(watermark)
            )
        # Use two joins, each with one small side, to avoid joining the full history.
        new_lines = join_purchases(self._orders, self._lines.filter(is_new))
        late_orders = join_purchases(
            self._orders.filter(is_new), self._lines.filter(~is_new)
        )
        new_purchases = new_lines.unionByName(late_orders).groupBy(*PAIR)
        self.table.upsert(new_purchases.agg(count("*").alias("purchases")), revision)

    def _ledger_path(self, revision: int) -> str:
        return f"{self.table.folder}/ledger/{revision}"


def merge_interaction_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, hours: int = 168
) -> DataFrame:
    """Merge new deliveries into the stored purchase counts and return a before/after comparison.

    If ``out_dir`` has no counts yet, they are initialized from all but the last ``hours`` of data.
    The merged counts always match a full recomputation.
    """
    tables = Tables(spark, data_dir)
    base_dir = out_dir or new_scratch_path(spark, "merge")
    line_tables = tables["prior_lines"], tables["last_lines"]
    counts = StoredCounts(
        f"{base_dir}/purchase_counts", tables["shop_orders"], line_tables
    )
    if counts.table.revision is None:
        counts.start(counts.latest_order - hours * _MICROS_PER_HOUR)
    old_counts = counts.table.read().withColumnRenamed("purchases", "old_purchases")
    counts.merge()

    outcome = (
        when(col("old_purchases") == 0, "inserted")
        .when(col("old_purchases") == col("purchases"), "unchanged")
        .otherwise("updated")
    )
    comparison = (
        counts.table.read().join(old_counts, PAIR, "left").fillna(0, "old_purchases")
    )
    return comparison.select(
        *PAIR, "old_purchases", "purchases", outcome.alias("outcome")
    )


def _with_file_metadata(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*", *(col(f"_metadata.{name}") for name in _FILE_METADATA_COLUMNS)
    )


def _build_file_manifest(rows: DataFrame, has_orders: bool) -> DataFrame:
    return rows.groupBy(*_FILE_METADATA_COLUMNS).agg(
        expr("unix_micros(max(loaded_at)) as covered_until"),
        expr("count_if(loaded_at is null) as undated"),
        lit(has_orders).alias("has_orders"),
    )


def _is_loaded_as_of(cutoff_micros: int) -> Column:
    return col("loaded_at") <= timestamp_micros(lit(cutoff_micros))
