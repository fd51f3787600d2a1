"""Validate and serve recommendation requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, isnull, lit, when

from cartlight.operators.catalogue import Catalogue

DEFAULT_K = 10
MAX_K = 50


def validate_k(k: int) -> None:
    """Raise ``ValueError`` unless ``k`` is between 1 and ``MAX_K``."""
    if not 1 <= k <= MAX_K:
        raise ValueError(f"the list length must be between 1 and {MAX_K}, not {k}")


def with_status(requests: DataFrame, known_users: DataFrame) -> DataFrame:
    """Fill in the default ``k`` and add ``status``: 'invalid', 'unknown_user' or 'ok'."""
    user_lookup = known_users.select("user_id", lit(True).alias("is_known"))
    status = (
        when(isnull("user_id") | ~col("k").between(1, MAX_K), "invalid")
        .when(isnull("is_known"), "unknown_user")
        .otherwise("ok")
    )
    joined = requests.fillna(DEFAULT_K, "k").join(user_lookup, "user_id", "left")
    return joined.select(*requests.columns, status.alias("status"))


def serve_requests(
    requests: DataFrame, users: DataFrame, catalogue: Catalogue
) -> DataFrame:
    """Add ``product_ids`` and ``scores`` to requests; both are empty unless ``status`` is 'ok'.

    Each distinct user is scored once, and each request gets the first ``k`` entries of that list.
    """
    is_ok = col("status") == "ok"
    requested_users = requests.filter(is_ok).select("user_id").distinct()
    top_k_lists = catalogue.top_k(
        users.join(requested_users, "user_id", "left_semi"), MAX_K
    )
    length = when(is_ok, col("k")).cast("int")
    sliced_cols = [
        coalesce(F.slice(column, 1, length), array()).alias(column)
        for column in ("product_ids", "scores")
    ]
    return requests.join(top_k_lists, "user_id", "left").select(
        *requests.columns, *sliced_cols
    )
