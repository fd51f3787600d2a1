"""User-item matrix jobs: interaction counts, id mappings, sparse rows and activity filters.

Jobs that process last orders fit their mappings on prior orders, or load saved mappings from
``fitted_dir`` if it is provided.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, count, lit, sort_array

from cartlight.errors import MissingInputError
from cartlight.operators.activity import filter_k_core, shape_by_threshold
from cartlight.operators.negatives import label_pairs
from cartlight.operators.purchases import (
    distinct_purchase_pairs,
    count_purchases,
    join_purchases,
    with_totals,
)
from cartlight.operators.sampling import DEFAULT_SEED
from cartlight.operators.vocabulary import Vocabulary, saved_ids
from cartlight.sources.scratch import materialize, new_scratch_path
from cartlight.sources.tables import Tables


def interaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per user-product pair, with per-user and per-product totals."""
    return with_totals(materialize(_count_all_purchases(Tables(spark, data_dir))))


def id_vocabularies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign contiguous indices to users and products with purchases, and save the mappings."""
    mappings_dir = f"{out_dir or new_scratch_path(spark, 'vocabulary')}/mappings"
    tables = Tables(spark, data_dir)
    Vocabulary.fit(join_purchases(tables["shop_orders"], tables.all_lines())).save(
        mappings_dir
    )
    return Vocabulary.load(spark, mappings_dir).ids


def extend_vocabularies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append unseen ids from the last orders to the mappings saved in ``out_dir``.

    If no mappings exist, they are first fitted on prior orders and saved. ``is_new`` flags every id
    added by an extension, in this call or a previous one.
    """
    mappings_dir = f"{out_dir or new_scratch_path(spark, 'vocabulary')}/mappings"
    tables = Tables(spark, data_dir)
    try:
        Vocabulary.load(spark, mappings_dir)
    except MissingInputError:
        _get_prior_vocabulary(tables).save(mappings_dir)
    Vocabulary.extend(
        join_purchases(tables["shop_orders"], tables["last_lines"]), mappings_dir
    )
    return saved_ids(spark, mappings_dir).selectExpr(
        "side", "original_id", "idx", "part > 0 as is_new"
    )


def encode_last_orders(
    spark: SparkSession, data_dir: str, fitted_dir: str | None = None
) -> DataFrame:
    """Encode last-order pairs with the prior-order mappings; unseen ids get a null index."""
    tables = Tables(spark, data_dir)
    pairs = distinct_purchase_pairs(tables["shop_orders"], tables["last_lines"])
    return _get_prior_vocabulary(tables, fitted_dir).encode(pairs, keep_unknown=True)


def label_last_orders(
    spark: SparkSession,
    data_dir: str,
    negatives: int = 1,
    seed: int = DEFAULT_SEED,
    fitted_dir: str | None = None,
) -> DataFrame:
    """Build labelled pairs from the last orders using the prior-order mappings.

    Unlike a random split, this is a temporal holdout: the examples come after the training data.
    A negative sample is a known product that is not in the user's last order.
    """
    tables = Tables(spark, data_dir)
    positives = materialize(
        distinct_purchase_pairs(tables["shop_orders"], tables["last_lines"])
    )
    return label_pairs(
        positives, _get_prior_vocabulary(tables, fitted_dir), negatives, seed
    )


def matrix_of_last_orders(
    spark: SparkSession, data_dir: str, fitted_dir: str | None = None
) -> DataFrame:
    """Encode last-order purchase counts with the prior-order mappings, dropping unseen ids."""
    tables = Tables(spark, data_dir)
    counts = count_purchases(tables["shop_orders"], tables["last_lines"])
    encoded = _get_prior_vocabulary(tables, fitted_dir).encode(counts)
    return encoded.select("user_idx", "item_idx", "purchases")


def binary_user_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's row of the binary interaction matrix as a sorted array of item indices.

    Pairs are deduplicated before aggregation, so array length is bounded by the catalogue size.
    """
    tables = Tables(spark, data_dir)
    purchase_pairs = materialize(
        distinct_purchase_pairs(tables["shop_orders"], tables.all_lines())
    )
    vocabulary = Vocabulary.fit(purchase_pairs)
    user_items = (
        vocabulary.encode(purchase_pairs, ["item"])
        .groupBy("user_id")
        .agg(
            sort_array(collect_list("item_idx")).alias("item_indices"),
            count("*").alias("n_cells"),
        )
    )
    n_columns = lit(vocabulary.sizes["item"]).cast("long").alias("n_columns")
    encoded = vocabulary.encode(user_items, ["user"])
    return encoded.select("user_id", "user_idx", "item_indices", "n_cells", n_columns)


def matrix_shape_by_threshold(
    spark: SparkSession, data_dir: str, thresholds: tuple[int, ...] = (1, 5)
) -> DataFrame:
    """Return the matrix shape and density for each pair of minimum-activity thresholds."""
    return shape_by_threshold(
        materialize(_count_all_purchases(Tables(spark, data_dir))), thresholds
    )


def activity_core(spark: SparkSession, data_dir: str, minimum: int = 5) -> DataFrame:
    """Apply iterative k-core filtering until every remaining user and product meets ``minimum``."""
    return filter_k_core(_count_all_purchases(Tables(spark, data_dir)), minimum)


def _count_all_purchases(tables: Tables) -> DataFrame:
    return count_purchases(tables["shop_orders"], tables.all_lines())


def _get_prior_vocabulary(tables: Tables, fitted_dir: str | None = None) -> Vocabulary:
    if fitted_dir:
        return Vocabulary.load(tables.spark, f"{fitted_dir}/mappings")
    return Vocabulary.fit(join_purchases(tables["shop_orders"], tables["prior_lines"]))
