"""Model promotion (stage 5) and reports on the training runs in the model registry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_min,
    asc_nulls_last,
    col,
    desc,
    lit,
    size,
    transform,
    try_element_at,
    when,
)

from cartlight.functions.columns import finite
from cartlight.models.early_stopping import follow_column
from cartlight.models.registry import (
    PRODUCTION,
    VERSION_KEY,
    Registry,
    flag_target_versions,
)
from cartlight.operators.ordering import with_rank_in_group
from cartlight.sources.scratch import materialize, new_scratch_path
from cartlight.sources.tables import Tables


def promote_model_version(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_name: str | None = None,
    version: int | None = None,
    stage: str = PRODUCTION,
    description: str | None = None,
) -> DataFrame:
    """Promote each model's latest version, or a specified one, and archive those it replaces.

    Updates ``registry`` in ``out_dir``, initialising it from model_versions if it does not exist.
    Returns every version with its stage before and after the promotion.
    """
    registry = Registry(
        spark, f"{out_dir or new_scratch_path(spark, 'promotion')}/registry"
    )
    if not registry.exists():
        registry.start_from(Tables(spark, data_dir)["model_versions"])
    old_stages = registry.versions().selectExpr(*VERSION_KEY, "stage as old_stage")
    targets = registry.promote(model_name, version, stage, description)
    versions = flag_target_versions(
        registry.versions().join(old_stages, VERSION_KEY), targets
    )
    return versions.selectExpr(
        *VERSION_KEY, "run_id", "old_stage", "stage as new_stage", "is_target"
    )


def model_version_history(
    spark: SparkSession,
    data_dir: str,
    model_name: str | None = None,
    stage: str | None = None,
) -> DataFrame:
    """Rank each model's versions and identify the latest overall, per stage and in production.

    Reads ``registry`` in ``data_dir``, falling back to model_versions, and modifies neither.
    ``stage`` only filters the output: positions and flags still reflect the model's full history.
    """
    tables = Tables(spark, data_dir)
    registry = Registry(spark, f"{data_dir}/registry")
    versions = registry.versions() if registry.exists() else tables["model_versions"]
    if model_name is not None:
        versions = versions.filter(col("model_name") == model_name)
    versions = versions.select(*VERSION_KEY, "run_id", "stage")
    latest_by_stage = versions.groupBy("model_name", "stage").agg(
        F.max("version").alias("in_stage")
    )
    window = Window.partitionBy("model_name")
    in_production = col("stage") == PRODUCTION
    latest = latest_by_stage.withColumns(
        {
            "in_model": F.max("in_stage").over(window),
            "production_version": F.max(when(in_production, col("in_stage"))).over(
                window
            ),
        }
    )
    if stage is not None:
        latest = latest.filter(col("stage") == stage)
    ranked = with_rank_in_group(versions, "model_name", ["version"])
    return ranked.join(materialize(latest), ["model_name", "stage"]).selectExpr(
        *versions.columns,
        "rank as position",
        "version = in_model as is_latest",
        "version = in_stage as is_latest_in_stage",
        "production_version",
    )


def early_stop_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate early stopping on each logged run to find its stopping epoch and best epoch."""
    state = follow_column(col("epochs.val_loss"), col("patience"), col("min_delta"))
    runs = Tables(spark, data_dir)["model_versions"].select(
        "run_id", state.alias("progress")
    )
    best_val_loss = when(col("best_epoch") > 0, col("best_val_loss"))
    return runs.select("run_id", "progress.*").withColumn(
        "best_val_loss", best_val_loss
    )


def run_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each run's log, and rank each model's runs by their lowest validation loss."""

    def get_finite_values(metric: str) -> Column:
        return array_compact(transform(f"epochs.{metric}", finite))

    total_seconds = aggregate(
        get_finite_values("epoch_time_s"), lit(0.0), lambda acc, x: acc + x
    )
    summaries = Tables(spark, data_dir)["model_versions"].select(
        "run_id",
        *VERSION_KEY,
        size("epochs").cast("long").alias("total_epochs"),
        finite(try_element_at("epochs.train_loss", lit(-1))).alias("final_train_loss"),
        array_min(get_finite_values("val_loss")).alias("lowest_val_loss"),
        (total_seconds / 60).alias("training_time_min"),
    )
    sort_order = [asc_nulls_last("lowest_val_loss"), desc("version"), "run_id"]
    return with_rank_in_group(summaries, "model_name", sort_order)
