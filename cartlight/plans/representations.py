"""Preprocessing (stage 1) for new orders: apply a saved representation without reading history."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, collect_list, sort_array

from cartlight.operators.activity import filter_active_pairs
from cartlight.operators.features import FEATURES, build_user_features
from cartlight.operators.negatives import label_pairs
from cartlight.operators.purchases import distinct_purchase_pairs, count_purchases
from cartlight.operators.sampling import sample_fraction
from cartlight.operators.scaling import Scaling
from cartlight.operators.vocabulary import Vocabulary
from cartlight.plans.preprocess import PreprocessSettings, preprocess, write_matrix
from cartlight.session import run_concurrently
from cartlight.sources.scratch import materialize, new_scratch_path, write_table
from cartlight.sources.tables import Tables

PRIOR_ORDERS_SETTINGS = PreprocessSettings(
    binary=True, scale=False, with_last_orders=False
)


def apply_representation(
    spark: SparkSession, data_dir: str, fitted_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Transform the purchases in last_lines using the representation saved in ``fitted_dir``.

    Reads only the fitted state, shop_orders and last_lines, and does not modify the fitted state.
    The output layout matches that of ``preprocess``.
    """
    settings = PreprocessSettings.load(spark, fitted_dir)
    out_dir = out_dir or new_scratch_path(spark, "applied")
    if out_dir.rstrip("/") == fitted_dir.rstrip("/"):
        raise ValueError(
            "the output would replace the fitted representation: name another folder"
        )
    tables = Tables(spark, data_dir)
    inputs = tables["shop_orders"], tables["last_lines"]
    match settings.representation:
        case "aggregated_features":
            features = build_user_features(*inputs)
            if settings.scale:
                features = Scaling.load(spark, f"{fitted_dir}/scaling.json").apply(
                    features
                )
            return write_table(features, f"{out_dir}/features")
        case "user_item_matrix":
            counts = materialize(count_purchases(*inputs))
            active_pairs = filter_active_pairs(
                counts, settings.min_user_purchases, settings.min_item_purchases
            )
            return write_matrix(
                active_pairs,
                _load_vocabulary(spark, fitted_dir),
                settings.binary,
                out_dir,
            )
        case "interaction_pairs":
            positives = materialize(distinct_purchase_pairs(*inputs))
            seed = settings.seed
            pairs = label_pairs(
                positives, _load_vocabulary(spark, fitted_dir), settings.negatives, seed
            )
            return write_table(
                sample_fraction(pairs, settings.fraction, seed), f"{out_dir}/pairs"
            )
    raise ValueError(
        f"representation {settings.representation!r} cannot be applied to new orders"
    )


def apply_saved_representations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: PreprocessSettings = PRIOR_ORDERS_SETTINGS,
) -> DataFrame:
    """Fit and save matrix and feature representations on prior orders; apply both to last orders.

    Returns one row per user in the last orders, with their fitted index (if any), their item
    indices in ascending order, and their features.
    """
    out_dir = out_dir or new_scratch_path(spark, "representations")

    def fit_and_apply(name: str) -> DataFrame:
        fitted_dir = f"{out_dir}/fitted/{name}"
        preprocess(spark, data_dir, fitted_dir, replace(settings, representation=name))
        return apply_representation(
            spark, data_dir, fitted_dir, f"{out_dir}/applied/{name}"
        )

    names = "user_item_matrix", "aggregated_features"
    matrix, features = run_concurrently(
        spark, *(partial(fit_and_apply, name) for name in names)
    )
    user_items = matrix.groupBy("user_id").agg(
        sort_array(collect_list("item_idx")).alias("listed")
    )
    users = _load_vocabulary(spark, f"{out_dir}/fitted/{names[0]}").encode(
        features, ["user"], True
    )
    item_indices = coalesce("listed", array()).alias("item_indices")
    return users.join(user_items, "user_id", "left").select(
        "user_id", "user_idx", item_indices, *FEATURES
    )


def _load_vocabulary(spark: SparkSession, fitted_dir: str) -> Vocabulary:
    return Vocabulary.load(spark, f"{fitted_dir}/mappings")
