"""Monitoring metrics for a stored model: loss, cold-start coverage and popularity bias."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    floor,
    lit,
    size,
    struct,
    when,
)

from cartlight.functions.columns import log_loss, ratio, sigmoid, total
from cartlight.models.stored import StoredModel, load_networks, list_network_groups
from cartlight.operators import profile
from cartlight.operators.features import orders_per_user
from cartlight.operators.ordering import with_position
from cartlight.operators.purchases import (
    ID_COLUMNS,
    PAIR,
    explode_sides,
    join_purchases,
)
from cartlight.operators.requests import DEFAULT_K
from cartlight.sources.tables import Tables, create_small_dataframe


def describe_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each network's shape and trainable parameter count for a model card.

    The count includes embeddings but excludes the stored mean and variance of normalisation layers.
    """
    model = StoredModel.load(spark, data_dir, network=None)
    layers = Tables(spark, data_dir)["net_layers"]
    vocabulary_stats = model.vectors().agg(
        struct(
            expr("count_if(side = 'user') as n_users"),
            expr("count_if(side = 'item') as n_items"),
            total(size("embedding")).alias("numbers"),
        )
    )
    n_layer_params = expr(
        "size(flatten(weights)) + size(bias) * if(norm is null, 1, 3)"
    )
    networks = layers.groupBy("network").agg(
        expr(
            "sort_array(collect_list(struct(layer, bigint(size(bias)) as n))).n as widths"
        ),
        F.sum(n_layer_params).alias("network_parameters"),
    )
    return networks.withColumn("vocabulary", vocabulary_stats.scalar()).selectExpr(
        "network",
        "vocabulary.n_users",
        "vocabulary.n_items",
        "widths",
        "network_parameters",
        "network_parameters + vocabulary.numbers as parameters",
    )


def score_pairs_by_network(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each stored network's predicted probability for each distinct labelled pair."""
    pairs = Tables(spark, data_dir)["pair_labels"].select(*PAIR).distinct()
    scored = _score_with_all_networks(pairs, model_dir or data_dir)
    return scored.select("network", *PAIR, sigmoid("logit").alias("score"))


def network_log_loss(
    spark: SparkSession,
    data_dir: str,
    pos_weight: float = 3.0,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute log loss per stored network and fold, with and without positive class weighting."""
    grouped = Tables(spark, data_dir)["pair_labels"].groupBy(*PAIR, "fold")
    pairs = grouped.agg(
        expr("count_if(label = 1) ones"), expr("count_if(label = 0) zeros")
    )
    n_rows = F.sum(col("ones") + col("zeros"))
    positive_loss = F.sum(col("ones") * log_loss("logit", label=1))
    negative_loss = F.sum(col("zeros") * log_loss("logit", label=0))
    return (
        _score_with_all_networks(pairs, model_dir or data_dir)
        .groupBy("network", "fold")
        .agg(
            n_rows.alias("n_rows"),
            ratio(positive_loss + negative_loss, n_rows).alias("log_loss"),
            ratio(positive_loss * pos_weight + negative_loss, n_rows).alias(
                "weighted_log_loss"
            ),
        )
    )


def cold_start_users(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return users who requested recommendations but are unknown to the model."""
    tables = Tables(spark, data_dir)
    model = StoredModel.load(spark, model_dir or data_dir, network=None)
    return (
        tables["rec_requests"]
        .filter("user_id is not null")
        .groupBy("user_id")
        .agg(
            count_distinct("request_id").alias("n_requests"),
            F.min("requested_at").alias("first_requested_at"),
        )
        .join(model.users, "user_id", "left_anti")
        .join(orders_per_user(tables["shop_orders"]), "user_id", "left")
        .fillna(0, "n_orders")
    )


def model_vocabulary_coverage(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compare the model's user and product vocabulary with the current purchase data.

    A *cold* id has purchases but no embedding; a *stale* id has an embedding but no purchases.
    A growing share of cold-start purchases indicates that the model needs retraining.
    """
    tables = Tables(spark, data_dir)
    model = StoredModel.load(spark, model_dir or data_dir, network=None)
    purchases = join_purchases(tables["shop_orders"], tables.all_lines())
    id_stats = (
        explode_sides(purchases, "1L as purchases", "false as is_known")
        .union(model.vectors().selectExpr("side", "original_id", "0L", "true"))
        .groupBy("side", "original_id")
        .agg(
            F.sum("purchases").alias("purchases"), bool_or("is_known").alias("is_known")
        )
    )
    sides = create_small_dataframe(
        spark, [{"side": side} for side in ID_COLUMNS], "side string"
    )
    is_known = col("is_known")
    has_purchases = col("purchases") > 0
    cold_purchases = total(when(~is_known, col("purchases")))
    return (
        id_stats.unionByName(sides, allowMissingColumns=True)
        .groupBy("side")
        .agg(
            count_if(is_known).alias("in_model"),
            count_if(has_purchases).alias("in_purchases"),
            count_if(~is_known).alias("cold"),
            count_if(~has_purchases).alias("stale"),
            ratio(cold_purchases, F.sum("purchases")).alias("cold_share"),
        )
    )


def recommendation_popularity_bias(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K, model_dir: str | None = None
) -> DataFrame:
    """Measure the popularity bias and catalogue coverage of the top-k recommendations."""
    model = StoredModel.load(spark, model_dir or data_dir)
    sales = profile.filter_sold_products(
        profile.aggregate_product_sales(Tables(spark, data_dir)["prior_lines"])
    )
    ranked = with_position(sales, [desc("purchases"), "product_id"])
    n_best_sellers = floor(profile.row_count(ranked) / profile.TOP_PART)
    flagged_sales = ranked.withColumn(
        "is_best_seller", col("position") < n_best_sellers
    )
    rec_counts = (
        model.recommend(k).groupBy("product_id").agg(count("*").alias("entries"))
    )

    def best_seller_share(column: str) -> Column:
        return ratio(total(when(col("is_best_seller"), col(column))), F.sum(column))

    summary = rec_counts.join(flagged_sales, "product_id", "full").agg(
        total("entries").alias("n_listed"),
        count("entries").alias("distinct_products"),
        best_seller_share("entries").alias("best_seller_share"),
        best_seller_share("purchases").alias("purchase_share"),
    )
    coverage = ratio("distinct_products", lit(model.catalogue.size)).alias("coverage")
    return summary.select(
        "n_listed", "distinct_products", coverage, "best_seller_share", "purchase_share"
    )


def _score_with_all_networks(pairs: DataFrame, model_dir: str) -> DataFrame:
    model = StoredModel.load(pairs.sparkSession, model_dir, network=None)
    name_groups = list_network_groups(pairs.sparkSession, model_dir)
    network_groups = (
        load_networks(pairs.sparkSession, model_dir, names) for names in name_groups
    )
    return reduce(
        DataFrame.union, (model.logits(pairs, networks) for networks in network_groups)
    )
