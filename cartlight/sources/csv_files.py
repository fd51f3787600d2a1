"""Lossless reading and writing of RFC 4180 CSV.

An empty field is null and a quoted empty field is an empty string, so no value is reserved for null.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_count
from pyspark.sql.types import StructField, StructType

from cartlight.sources.schemas import SCHEMAS, TEXT, require_columns

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"

# Spark reads an empty field as nullValue, then converts every value equal to it to null. The
# default is "", which would also null out empty strings, so use a sentinel that occurs in no file.
_NULL_MARKER = f"null-{uuid.uuid4().hex}"


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory of CSV files with headers."""
    df.write.options(**_CSV_OPTIONS, timestampFormat=_TIMESTAMP_FORMAT).csv(path)


def read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a CSV file or directory using the declared schema of ``table``.

    Columns are matched by header name, in any order, and undeclared ones are read as strings. The
    read fails if a required column is missing or a value cannot be parsed as its declared type.
    """
    header = spark.read.options(**_CSV_OPTIONS).csv(path).columns
    require_columns(table, header)
    fields = {field.name: field for field in SCHEMAS[table]}
    schema = StructType(
        [fields.get(name.lower(), StructField(name, TEXT)) for name in header]
    )
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS,
        nullValue=_NULL_MARKER,
        mode="FAILFAST",
        enforceSchema=False,
        multiLine=any(field.dataType == TEXT for field in schema)
        and _has_multiline_records(spark, path),
    )
    return reader.csv(path)


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select exactly the declared columns of ``table``, filling missing optional ones with null."""
    existing_columns = set(df.columns)
    return df.select(
        *(
            (
                field.name
                if field.name in existing_columns
                else lit(None).cast(field.dataType).alias(field.name)
            )
            for field in SCHEMAS[table]
        )
    )


def _has_multiline_records(spark: SparkSession, path: str) -> bool:
    """Check for line breaks in quoted fields. Only then must each file be read by a single task."""
    n_quotes = regexp_count("value", lit(_CSV_OPTIONS["quote"]))
    return not spark.read.text(path).filter(n_quotes % 2 == 1).isEmpty()
