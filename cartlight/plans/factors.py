"""Jobs that learn user and product embeddings from purchase data only."""

from __future__ import annotations

from dataclasses import asdict, replace
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnull, when

from cartlight.models.factors import FactorSettings, fit_factors
from cartlight.models.stored import StoredModel, save_vectors
from cartlight.operators.purchases import SIDED_ID, distinct_purchase_pairs
from cartlight.operators.requests import DEFAULT_K
from cartlight.sources.files import exists, write_json
from cartlight.sources.scratch import materialize, new_scratch_path
from cartlight.sources.tables import Tables


def fit_latent_factors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: FactorSettings = FactorSettings(),
) -> DataFrame:
    """Fit and save user and product embeddings so that purchased pairs score highest."""
    tables = Tables(spark, data_dir)
    vectors = fit_factors(
        distinct_purchase_pairs(tables["shop_orders"], tables.all_lines()), settings
    )
    return save_vectors(
        vectors, out_dir or new_scratch_path(spark, "factors")
    ).vectors()


def latent_factor_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: FactorSettings = FactorSettings(),
    k: int = DEFAULT_K,
) -> DataFrame:
    """Fit and save embeddings on prior orders, then recommend items for each user's next order."""
    tables = Tables(spark, data_dir)
    vectors = fit_factors(
        distinct_purchase_pairs(tables["shop_orders"], tables["prior_lines"]), settings
    )
    return save_vectors(
        vectors, out_dir or new_scratch_path(spark, "factors")
    ).recommend(k)


def retrain_with_new_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: FactorSettings = FactorSettings(),
    model_dir: str | None = None,
) -> DataFrame:
    """Retrain stored embeddings on all purchases so that new users and products can be served.

    Each id's status is 'new', 'refreshed' or 'kept' (no purchases, embedding unchanged). The result
    is saved as the first unused ``version-<n>`` in ``out_dir``; the stored model is not modified.
    """
    out_dir, model_dir = (
        out_dir or new_scratch_path(spark, "factors"),
        model_dir or data_dir,
    )
    tables = Tables(spark, data_dir)
    base_model = StoredModel.load(spark, model_dir, network=None)
    settings = replace(settings, rank=base_model.embedding_dim() or settings.rank)
    purchase_pairs = distinct_purchase_pairs(tables["shop_orders"], tables.all_lines())
    fitted_vectors = fit_factors(purchase_pairs, settings, base_model.vectors())

    status = (
        when(isnull("old"), "new").when(isnull("new"), "kept").otherwise("refreshed")
    )
    joined = fitted_vectors.withColumnRenamed("embedding", "new").join(
        base_model.vectors().withColumnRenamed("embedding", "old"), SIDED_ID, "full"
    )
    embedding = coalesce("new", "old").alias("embedding")
    vectors = materialize(joined.select(*SIDED_ID, status.alias("status"), embedding))

    candidate_dirs = (f"{out_dir}/version-{version}" for version in count(1))
    version_dir = next(path for path in candidate_dirs if not exists(spark, path))
    save_vectors(vectors, version_dir)
    metadata = {"started_from": model_dir, "settings": asdict(settings)}
    write_json(spark, f"{version_dir}/version.json", metadata)
    return vectors
