"""Helpers for writing test tables and comparing results."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartlight.sources.schemas import SCHEMAS
from cartlight.sources.tables import create_small_dataframe

PURCHASES_SQL = """
    SELECT user_id, product_id, order_id, source
    FROM (SELECT *, 'prior' AS source FROM prior_lines UNION ALL SELECT *, 'last' FROM last_lines)
    JOIN shop_orders USING (order_id)
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL
"""


def create_dataframe(spark, rows, schema):
    """Create a DataFrame from tuples and a DDL schema string."""
    columns = StructType.fromDDL(schema).names
    return create_small_dataframe(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def write_rows(path, table, rows):
    """Write tuples in the column order of ``table`` as one Parquet file."""
    schema = to_arrow_schema(SCHEMAS[table])
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=False)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir, tables):
    for table, rows in tables.items():
        write_rows(f"{data_dir}/{table}.parquet", table, rows)
    return str(data_dir)


def sql(data_dir, query):
    """Run a DuckDB query over the tables in ``data_dir`` and return the rows as dicts.

    The ``purchases`` view is also available when its source tables exist.
    """
    with duckdb.connect() as connection:
        existing_tables = [
            table for table in SCHEMAS if Path(f"{data_dir}/{table}.parquet").exists()
        ]
        for table in existing_tables:
            path = Path(f"{data_dir}/{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
        if {"shop_orders", "prior_lines", "last_lines"} <= set(existing_tables):
            connection.execute(f"CREATE VIEW purchases AS {PURCHASES_SQL}")
        return records(pa.table(connection.sql(query)))


def records(result):
    """Convert a DataFrame or an Arrow table to a list of dicts."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else list(result)


def collect_sorted_tuples(result):
    """Collect the rows as a sorted list of tuples."""
    return sorted(
        (tuple(record.values()) for record in records(result)), key=_row_sort_key
    )


def assert_records_equal(actual, expected, tolerance=1e-9):
    """Assert that both results have the same rows, including duplicates, in any order.

    Columns are matched by name and floats are compared within ``tolerance``.
    """
    actual, expected = records(actual), records(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not actual:
        return
    assert set(actual[0]) == set(
        expected[0]
    ), f"{list(actual[0])} is not {list(expected[0])}"
    columns = sorted(
        actual[0], key=lambda name: any(type(row[name]) is float for row in actual)
    )
    sorted_results = (
        sorted(
            ([_normalize_value(row[name]) for name in columns] for row in rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_results, strict=True):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{columns}: {actual_row} is not {expected_row}"


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _row_sort_key(row):
    return [
        (1, 0) if value is None else (2, 0) if value != value else (0, value)
        for value in row
    ]


def _is_close(actual, expected, tolerance):
    if isinstance(actual, list) and isinstance(expected, list):
        pairs = zip(actual, expected, strict=False)
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in pairs
        )
    if isinstance(actual, float) and isinstance(expected, int | float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
