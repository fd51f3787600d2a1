"""Readers for a directory of input tables."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartlight.errors import MissingInputError
from cartlight.session import set_defaults
from cartlight.sources.csv_files import conform_to_schema, read_csv
from cartlight.sources.files import exists
from cartlight.sources.schemas import REQUIRED_COLUMNS, SCHEMAS, require_columns

# Alternative file names commonly used in order exports.
_EXPORT_NAMES = {
    "shop_orders": "orders",
    "prior_lines": "order_products__prior",
    "last_lines": "order_products__train",
}


class Tables:
    """Reader for the ``<table>.parquet`` or ``<table>.csv`` files and directories in ``folder``.

    ``tables["shop_orders"]`` validates the required columns and reads with the declared schema.
    Every job uses this class, so it also applies the default skew and state settings to the session
    unless they are already configured.
    """

    def __init__(self, spark: SparkSession, folder: str):
        set_defaults(spark)
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self._read(table)
        return self._opened[table]

    def path(self, table: str, formats: tuple[str, ...] = ("parquet", "csv")) -> str:
        """Resolve the path of ``table``, trying ``formats`` in order."""
        names = [f"{table}.{suffix}" for suffix in formats]
        if "csv" in formats and table in _EXPORT_NAMES:
            names.append(f"{_EXPORT_NAMES[table]}.csv")
        for name in names:
            if exists(self.spark, f"{self.folder}/{name}"):
                return f"{self.folder}/{name}"
        raise MissingInputError(
            f"{self.folder} has no table {table} ({' or '.join(names)})"
        )

    def all_lines(self, with_last_orders: bool = True) -> DataFrame:
        """Union the order line tables, keeping duplicates, with ``source`` 'prior' or 'last'."""
        prior = self["prior_lines"].withColumn("source", lit("prior"))
        if not with_last_orders:
            return prior
        return prior.unionByName(self["last_lines"].withColumn("source", lit("last")))

    def fold(self, name: str) -> DataFrame:
        """Return the labelled pairs in the 'train', 'val' or 'test' fold."""
        return self["pair_labels"].where(col("fold") == name)

    def _read(self, table: str) -> DataFrame:
        path = self.path(table)
        if path.endswith(".csv"):
            return conform_to_schema(read_csv(self.spark, path, table), table)
        if table in REQUIRED_COLUMNS:
            require_columns(table, self.spark.read.parquet(path).columns)
        return self.spark.read.schema(SCHEMAS[table]).parquet(path)


def read_stage_output(
    spark: SparkSession, path: str, schema: str, stage: str
) -> DataFrame:
    """Read the Parquet output of ``stage``. Raise ``MissingInputError`` if absent or incomplete."""
    set_defaults(spark)
    if not exists(spark, f"{path}/_SUCCESS"):
        raise MissingInputError(
            f"no finished table at {path}: run the {stage} stage first"
        )
    return spark.read.schema(schema).parquet(path)


def create_small_dataframe(
    spark: SparkSession, records: Sequence[dict[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few records via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
