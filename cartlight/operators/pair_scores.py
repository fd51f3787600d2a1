"""Batch scoring of user-product pairs with neural networks."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, lit, map_from_arrays

from cartlight.functions.arrow import to_matrix, to_vectors
from cartlight.functions.network import Network, forward
from cartlight.operators.lookup import skew_aware_join
from cartlight.operators.purchases import PAIR
from cartlight.operators.sharding import repartition_evenly
from cartlight.sources.scratch import materialize

# This many 64-dimensional float embeddings take 32 MB.
MAX_BROADCAST_VECTORS = 1 << 17


def score_pairs(
    pairs: DataFrame,
    users: DataFrame,
    items: DataFrame,
    networks: Mapping[str, Network],
) -> DataFrame:
    """Score ``pairs``, returning one row with ``network`` and ``logit`` per input row and network.

    Pairs whose user or product has no embedding are dropped. Embeddings are serialized to Python
    once, regardless of the number of networks.
    """
    names = list(networks)
    models = list(networks.values())

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = np.hstack(
                [to_matrix(batch[side], np.float32) for side in ("user", "item")]
            )
            logits = np.array([forward(model, inputs) for model in models])
            pair_logits = to_vectors(
                logits.reshape(len(models), len(batch)).T, np.float64
            )
            yield batch.drop_columns(["user", "item"]).append_column(
                "logits", pair_logits
            )

    # A shuffle join redistributes the pairs anyway and would undo any earlier repartitioning.
    embeddings = {
        "user_id": users.selectExpr("user_id", "embedding as user"),
        "product_id": items.selectExpr("product_id", "embedding as item"),
    }
    shuffle_keys = [
        key for key, df in embeddings.items() if df.count() > MAX_BROADCAST_VECTORS
    ]
    joined = pairs if shuffle_keys else repartition_evenly(pairs, *PAIR)
    for key in shuffle_keys:
        joined = skew_aware_join(materialize(joined), embeddings.pop(key), key)
    for key, df in embeddings.items():
        joined = joined.join(broadcast(df), key)
    schema = f"{pairs.schema.toDDL()}, logits array<double>"
    scored = joined.select(*pairs.columns, "user", "item").mapInArrow(
        score_batches, schema
    )
    logits_by_network = map_from_arrays(lit(names).cast("array<string>"), "logits")
    return scored.select(
        explode(logits_by_network).alias("network", "logit"), *pairs.columns
    )
