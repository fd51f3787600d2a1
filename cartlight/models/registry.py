"""The model registry: a table with one row per version of each model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cartlight.errors import NoExamplesError, WriteConflictError
from cartlight.sources.keyed_table import KeyedTable
from cartlight.sources.schemas import SCHEMAS, TEXT, build_schema
from cartlight.sources.tables import create_small_dataframe

DEFAULT_MODEL_NAME = "recommender"

UNSTAGED = "None"
STAGING = "Staging"
PRODUCTION = "Production"
ARCHIVED = "Archived"
TARGET_STAGES = (STAGING, PRODUCTION, ARCHIVED)

VERSION_KEY = ["model_name", "version"]

_SCHEMA = StructType(
    [*SCHEMAS["model_versions"], *build_schema(description=TEXT, model_folder=TEXT)]
)


def flag_target_versions(versions: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``is_target``. Joining on the full key avoids skew from models with many versions."""
    flagged_targets = targets.withColumn("is_target", lit(True))
    return versions.join(flagged_targets, VERSION_KEY, "left").fillna(
        False, "is_target"
    )
