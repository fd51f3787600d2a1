"""Entry points for the file-based streaming jobs.

Each job reads ``<table>.parquet`` directories in ``data_dir`` and returns its output table. If
``every`` is a trigger interval such as '5 minutes', the job runs until stopped. Otherwise it
processes all available files and exits, and the next run with the same ``out_dir`` resumes from
the checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cartlight.models.stored import StoredModel
from cartlight.streaming import orders, requests
from cartlight.streaming.upkeep import read_stream


@dataclass(frozen=True)
class TriggerSettings:
    """The trigger interval and the maximum number of files per source in each micro-batch."""

    every: str | None = None
    files_per_batch: int = 1000


def stream_product_popularity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Update each product's purchase count and reorder rate as order lines arrive."""
    lines = read_stream(spark, data_dir, "prior_lines", pace.files_per_batch)
    return orders.maintain_product_popularity(lines, out_dir, pace.every).wait()


def stream_interaction_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Update user-product purchase counts as orders and lines arrive, in any order."""
    order_stream = read_stream(spark, data_dir, "shop_orders", pace.files_per_batch)
    lines = read_stream(spark, data_dir, "prior_lines", pace.files_per_batch)
    return orders.maintain_interaction_counts(
        order_stream, lines, out_dir, pace.every
    ).wait()


def stream_user_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Update the seven user features as orders and lines arrive, in any order."""
    prior = read_stream(spark, data_dir, "prior_lines", pace.files_per_batch)
    last = read_stream(spark, data_dir, "last_lines", pace.files_per_batch)
    order_stream = read_stream(spark, data_dir, "shop_orders", pace.files_per_batch)
    return orders.maintain_user_features(
        order_stream, prior.union(last), out_dir, pace.every
    ).wait()


def stream_active_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Update each user's latest order gap and active flag, allowing for late-arriving orders."""
    order_stream = read_stream(spark, data_dir, "shop_orders", pace.files_per_batch)
    return orders.maintain_active_users(order_stream, out_dir, pace.every).wait()


def stream_serve_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    pace: TriggerSettings = TriggerSettings(),
    model_dir: str | None = None,
) -> DataFrame:
    """Serve each incoming recommendation request exactly once."""
    model = StoredModel.load(spark, model_dir or data_dir)
    request_stream = read_stream(spark, data_dir, "rec_requests", pace.files_per_batch)
    return requests.keep_answering(request_stream, model, out_dir, pace.every).wait()


def stream_request_outcomes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    pace: TriggerSettings = TriggerSettings(),
    model_dir: str | None = None,
) -> DataFrame:
    """Count served, invalid and cold-start requests per hour as they arrive."""
    known_users = StoredModel.load(spark, model_dir or data_dir, network=None).users
    request_stream = read_stream(spark, data_dir, "rec_requests", pace.files_per_batch)
    return requests.maintain_request_outcomes(
        request_stream, known_users, out_dir, pace.every
    ).wait()
