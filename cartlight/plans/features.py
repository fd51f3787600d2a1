"""User feature engineering jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlight.operators.features import (
    ACTIVE_WITHIN_DAYS,
    FEATURES,
    build_user_features,
    compute_user_recency,
)
from cartlight.operators.scaling import Scaling
from cartlight.sources.scratch import materialize, new_scratch_path
from cartlight.sources.tables import Tables


def user_features_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven unscaled shopping behaviour features for each user."""
    tables = Tables(spark, data_dir)
    return build_user_features(tables["shop_orders"], tables.all_lines())


def scale_last_order_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a scaler on prior-order features, save it, and apply it to last-order features."""
    scaler_path = f"{out_dir or new_scratch_path(spark, 'features')}/scaling.json"
    tables = Tables(spark, data_dir)
    prior_features = materialize(
        build_user_features(tables["shop_orders"], tables["prior_lines"])
    )
    Scaling.fit(prior_features, FEATURES).save(spark, scaler_path)
    last_features = build_user_features(tables["shop_orders"], tables["last_lines"])
    return Scaling.load(spark, scaler_path).apply(last_features)


def user_last_gap(
    spark: SparkSession, data_dir: str, active_within: float = ACTIVE_WITHIN_DAYS
) -> DataFrame:
    """Return each user's latest known gap between orders and flag active users."""
    return compute_user_recency(Tables(spark, data_dir)["shop_orders"], active_within)
