"""Declared schemas and required columns of the input tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from cartlight.errors import MissingColumnError

LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
TIME = TimestampType()
FLOAT_ARRAY = ArrayType(FloatType())


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_LINES_SCHEMA = build_schema(
    order_id=LONG,
    product_id=LONG,
    add_to_cart_order=LONG,
    reordered=LONG,
    loaded_at=TIME,
)

SCHEMAS = {
    "shop_orders": build_schema(
        order_id=LONG,
        user_id=LONG,
        order_number=LONG,
        order_dow=LONG,
        order_hour_of_day=LONG,
        days_since_prior_order=DOUBLE,
        loaded_at=TIME,
    ),
    "prior_lines": _LINES_SCHEMA,
    "last_lines": _LINES_SCHEMA,
    "products": build_schema(
        product_id=LONG, product_name=TEXT, aisle_id=LONG, department_id=LONG
    ),
    "aisles": build_schema(aisle_id=LONG, aisle=TEXT),
    "departments": build_schema(department_id=LONG, department=TEXT),
    "pair_labels": build_schema(user_id=LONG, product_id=LONG, label=LONG, fold=TEXT),
    "user_vectors": build_schema(user_id=LONG, embedding=FLOAT_ARRAY),
    "item_vectors": build_schema(product_id=LONG, embedding=FLOAT_ARRAY),
    "net_layers": build_schema(
        network=TEXT,
        layer=LONG,
        weights=ArrayType(FLOAT_ARRAY),
        bias=FLOAT_ARRAY,
        norm=build_schema(
            mean=FLOAT_ARRAY, variance=FLOAT_ARRAY, gain=FLOAT_ARRAY, shift=FLOAT_ARRAY
        ),
        activation=TEXT,
    ),
    "stored_models": build_schema(model_id=LONG, run_id=TEXT, network=TEXT),
    "stored_user_vectors": build_schema(
        user_id=LONG, model_id=LONG, embedding=FLOAT_ARRAY
    ),
    "stored_item_vectors": build_schema(
        product_id=LONG, model_id=LONG, embedding=FLOAT_ARRAY
    ),
    "rec_requests": build_schema(
        request_id=LONG, user_id=LONG, k=LONG, requested_at=TIME
    ),
    "model_versions": build_schema(
        run_id=TEXT,
        model_name=TEXT,
        version=LONG,
        stage=TEXT,
        embedding_dim=LONG,
        learning_rate=DOUBLE,
        pos_weight=DOUBLE,
        patience=LONG,
        min_delta=DOUBLE,
        epochs=ArrayType(
            build_schema(train_loss=DOUBLE, val_loss=DOUBLE, epoch_time_s=DOUBLE)
        ),
    ),
}

RAW_TABLES = (
    "shop_orders",
    "prior_lines",
    "last_lines",
    "products",
    "aisles",
    "departments",
)

REQUIRED_COLUMNS = {
    "shop_orders": ("order_id", "user_id"),
    "prior_lines": ("order_id", "product_id"),
    "last_lines": ("order_id", "product_id"),
}


def require_columns(table: str, columns: Iterable[str]) -> None:
    """Raise ``MissingColumnError`` listing any missing required columns. Extras are allowed."""
    present = {column.lower() for column in columns}
    missing = [
        column for column in REQUIRED_COLUMNS.get(table, ()) if column not in present
    ]
    if missing:
        raise MissingColumnError(
            f"{table} lacks required column(s): {', '.join(missing)}"
        )
