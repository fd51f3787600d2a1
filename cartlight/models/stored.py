"""A recommender stored as three tables: user_vectors, item_vectors and, optionally, net_layers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, size

from cartlight.errors import MissingInputError
from cartlight.functions.columns import sigmoid
from cartlight.functions.descent import LayerView
from cartlight.functions.network import Layer, Network
from cartlight.operators.catalogue import Catalogue, explode_lists
from cartlight.operators.pair_scores import score_pairs
from cartlight.operators.purchases import ID_COLUMNS, union_sides, select_side
from cartlight.session import run_concurrently
from cartlight.sources.schemas import SCHEMAS
from cartlight.sources.scratch import write_table
from cartlight.sources.tables import Tables, create_small_dataframe

SERVING = "serving"

# Networks are sent to every task, so their total weight count is checked at load time.
MAX_WEIGHTS = 1 << 24

_WEIGHT_COUNT_EXPR = "sum(size(flatten(weights)))"


@dataclass(frozen=True)
class StoredModel:
    """Scores user-product pairs by network probability, or dot product if there is no network."""

    users: DataFrame
    items: DataFrame
    network: Network | None = None

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, network: str | None = SERVING
    ) -> StoredModel:
        """Load the model in ``folder`` with the named ``network``, or only its vectors if None."""
        users, items = (
            _read_model_table(spark, folder, f"{side}_vectors") for side in ID_COLUMNS
        )
        return cls(
            users, items, network and load_networks(spark, folder, [network])[network]
        )

    @classmethod
    def load_kept(
        cls, spark: SparkSession, folder: str, model_id: int, network: str
    ) -> StoredModel:
        """Load ``model_id`` from the vector tables in ``folder`` that several models share."""
        tables = (
            _read_model_table(spark, folder, f"stored_{side}_vectors")
            for side in ID_COLUMNS
        )
        users, items = (
            df.filter(col("model_id") == model_id).drop("model_id") for df in tables
        )
        return cls(users, items, load_networks(spark, folder, [network])[network])

    @cached_property
    def catalogue(self) -> Catalogue:
        """The product catalogue, built once and reused for all of this model's recommendations."""
        return Catalogue(self.items, self.network)

    def embedding_dim(self) -> int | None:
        """Return the embedding dimension, or None if the model has no embeddings."""
        sample = self.vectors().select(size("embedding")).first()
        return sample[0] if sample else None

    def vectors(self) -> DataFrame:
        """Return all embeddings as (side, original_id, embedding)."""
        return union_sides(self.users, self.items)

    def recommend(
        self, k: int, users: DataFrame | None = None, seen: DataFrame | None = None
    ) -> DataFrame:
        """Return the top ``k`` products per user as (user_id, rank, product_id, score).

        Covers all known users, or only those in ``users`` if given. ``seen`` holds the distinct
        (user_id, product_id) pairs to exclude.
        """
        user_vectors = self.users
        if users is not None:
            user_vectors = user_vectors.join(
                users.select("user_id").distinct(), "user_id", "left_semi"
            )
        return self.ranked_rows(self.catalogue.top_k(user_vectors, k, seen))

    def ranked_rows(self, top_k_lists: DataFrame) -> DataFrame:
        """Explode top-k lists into rows, converting network logits to probabilities."""
        rows = explode_lists(top_k_lists)
        return rows.withColumn("score", sigmoid("score")) if self.network else rows

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add the network's probability as ``score`` to the pairs that have both embeddings."""
        scored = self.logits(pairs, {SERVING: self.network})
        return scored.select(*pairs.columns, sigmoid("logit").alias("score"))

    def logits(self, pairs: DataFrame, networks: Mapping[str, Network]) -> DataFrame:
        """Return a ``logit`` row for each ``network`` and each pair that has both embeddings."""
        return score_pairs(pairs, self.users, self.items, networks)


def list_network_groups(spark: SparkSession, folder: str) -> list[list[str]]:
    """List the network names in a model folder, in groups small enough to load together."""
    sizes = (
        _read_model_table(spark, folder, "net_layers")
        .groupBy("network")
        .agg(expr(_WEIGHT_COUNT_EXPR))
    )
    groups, remaining_capacity = [[]], MAX_WEIGHTS
    for name, n_weights in sorted(sizes.collect()):
        if n_weights > remaining_capacity and groups[-1]:
            groups.append([])
            remaining_capacity = MAX_WEIGHTS
        groups[-1].append(name)
        remaining_capacity -= n_weights
    return groups


def load_networks(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> dict[str, Network]:
    """Load the named networks from a model folder, using their stored layer shapes."""
    layers = _read_model_table(spark, folder, "net_layers").filter(
        col("network").isin(list(names))
    )
    n_weights = layers.selectExpr(_WEIGHT_COUNT_EXPR).first()[0] or 0
    if n_weights > MAX_WEIGHTS:
        raise ValueError(
            f"{n_weights} weights exceed the {MAX_WEIGHTS} that a task can be sent"
        )

    networks: dict[str, dict[int, Layer]] = {}
    for row in layers.toArrow().sort_by("layer").to_pylist():
        layer = Layer(
            np.array(row["weights"]), np.array(row["bias"]), row["activation"]
        )
        if row["norm"]:
            layer = layer.normalised(
                **{name: np.array(x) for name, x in row["norm"].items()}
            )
        networks.setdefault(row["network"], {})[row["layer"]] = layer
    missing = set(names or ()) - set(networks)
    if missing:
        raise MissingInputError(
            f"the model in {folder} has no network {', '.join(missing)}"
        )
    return {
        name: list(by_number.values()) for name, by_number in sorted(networks.items())
    }


def save_vectors(vectors: DataFrame, folder: str) -> StoredModel:
    """Write (side, original_id, embedding) rows to a model's user and item vector tables."""

    def save(side: str) -> DataFrame:
        side_vectors = select_side(vectors, side).select(ID_COLUMNS[side], "embedding")
        return write_table(side_vectors, f"{folder}/{side}_vectors.parquet")

    return StoredModel(
        *run_concurrently(vectors.sparkSession, *(partial(save, s) for s in ID_COLUMNS))
    )


def save_network(spark: SparkSession, layers: Sequence[LayerView], folder: str) -> None:
    """Write ``layers`` as a model's serving network."""
    rows = [
        {
            "network": SERVING,
            "layer": layer_number,
            "weights": list(layer.weights),
            "bias": layer.bias,
            "norm": layer.norm and layer.norm._asdict(),
            "activation": layer.activation,
        }
        for layer_number, layer in enumerate(layers, start=1)
    ]
    write_table(
        create_small_dataframe(spark, rows, SCHEMAS["net_layers"]),
        f"{folder}/net_layers.parquet",
    )


def _read_model_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    try:
        return Tables(spark, folder)[table]
    except MissingInputError as error:
        message = f"no stored model in {folder}, {table} is missing: run the train stage first"
        raise MissingInputError(message) from error
