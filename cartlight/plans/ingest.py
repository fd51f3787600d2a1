"""Jobs that ingest the shop's raw exports and join order lines to orders and products."""

from __future__ import annotations

from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from cartlight.functions.columns import ratio
from cartlight.session import run_concurrently
from cartlight.sources.csv_files import read_csv
from cartlight.sources.schemas import RAW_TABLES, REQUIRED_COLUMNS
from cartlight.sources.scratch import materialize, new_scratch_path, write_table
from cartlight.sources.tables import Tables, create_small_dataframe

_REPORT_SCHEMA = (
    "table_name string, n_columns bigint, rows_read bigint, rows_accepted bigint,"
    " rows_rejected bigint"
)
_ORDER_COLUMNS = ("user_id", "order_number", "order_dow", "order_hour_of_day")
_LINE_COLUMNS = ("product_id", "add_to_cart_order", "reordered")


def ingest_csv_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert the six CSV exports to typed Parquet tables and return their row counts.

    Rows missing a required id are written to ``quarantine`` instead. Nothing else is changed or
    dropped, and ``out_dir`` can be passed to any other job as its ``data_dir``.
    """
    out_dir = out_dir or new_scratch_path(spark, "ingest")
    exports = Tables(spark, data_dir)
    steps = (partial(_ingest_table, exports, table, out_dir) for table in RAW_TABLES)
    return create_small_dataframe(
        spark, run_concurrently(spark, *steps), _REPORT_SCHEMA
    )


def _ingest_table(exports: Tables, table: str, out_dir: str) -> dict[str, str | int]:
    # CSV parsing dominates the cost, so materialize to Parquet once before splitting the rows.
    df = materialize(read_csv(exports.spark, exports.path(table, ("csv",)), table))
    has_null_id = reduce(or_, map(isnull, REQUIRED_COLUMNS.get(table, ())), lit(False))
    accepted = write_table(df.filter(~has_null_id), f"{out_dir}/{table}.parquet")
    rejected = write_table(
        df.filter(has_null_id), f"{out_dir}/quarantine/{table}.parquet"
    )
    return {
        "table_name": table,
        "n_columns": len(df.columns),
        "rows_read": df.count(),
        "rows_accepted": accepted.count(),
        "rows_rejected": rejected.count(),
    }


def lines_with_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the lines from both order line tables to orders, adding user and order details."""
    tables = Tables(spark, data_dir)
    joined = tables.all_lines().join(tables["shop_orders"], "order_id")
    return joined.select("source", "order_id", *_ORDER_COLUMNS, *_LINE_COLUMNS)


def unmatched_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each order line table's rows by the first failed referential integrity check, if any."""
    tables = Tables(spark, data_dir)
    orders = tables["shop_orders"].selectExpr(
        "order_id", "user_id is not null as has_user"
    )
    products = tables["products"].selectExpr("product_id", "true as is_listed")
    outcome = (
        when(isnull("order_id") | col("lacks_product"), "null_id")
        .when(isnull("has_user"), "unknown_order")
        .when(~col("has_user"), "no_user")
        .when(isnull("is_listed"), "unknown_product")
        .otherwise("matched")
    )
    return (
        tables.all_lines()
        .join(products, "product_id", "left")
        .groupBy(
            "source",
            "order_id",
            "is_listed",
            isnull("product_id").alias("lacks_product"),
        )
        .agg(count("*").alias("n_lines"))
        .join(orders, "order_id", "left")
        .groupBy("source", outcome.alias("outcome"))
        .agg(F.sum("n_lines").alias("n_lines"))
        .withColumn(
            "share",
            ratio("n_lines", F.sum("n_lines").over(Window.partitionBy("source"))),
        )
    )
