"""Size-limited samples of labelled texts for training the classifiers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, length, shiftrightunsigned

from cartlight.functions.columns import seeded_hash
from cartlight.llm.corpus import stage_to_scratch, text_bytes
from cartlight.sources.scratch import release_materialized
from cartlight.sources.tables import create_small_dataframe


@dataclass(frozen=True)
class SampleLimits:
    """Limits on a training sample: ``max_rows`` untruncated texts and ``max_bytes`` in total."""

    max_rows: int = 6_000
    max_bytes: int = 20 << 20
    seed: int = 42


def sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    columns: Sequence[str],
    limits: SampleLimits,
    balanced: bool = False,
) -> tuple[list[bytes], dict[str, np.ndarray]]:
    """Return a seeded, randomly ordered sample of texts and their values for the label ``columns``.

    ``labels`` is joined on ``doc_id``; rows with a null id, a null label or an empty text are
    excluded. Only ids are shuffled to draw the sample. Rows are deduplicated by text and labels,
    so a heavily duplicated text cannot dominate. With ``balanced``, each label combination gets a
    roughly equal share of the sample until its rows are exhausted.
    """
    aliases = [f"label_{i}" for i in range(len(columns))]
    labelled = labels.select("doc_id", *columns).toDF("doc_id", *aliases).dropna()
    labelled = labelled.join(docs.select("doc_id"), "doc_id", "left_semi")
    priority = shiftrightunsigned(seeded_hash(limits.seed, "sample", "doc_id"), 1).cast(
        "double"
    )
    if balanced:
        labelled = labelled.join(
            stage_to_scratch(labelled.groupBy(*aliases).count()), aliases
        )
        priority *= F.col("count")
    sampled = (
        labelled.orderBy(priority, *aliases)
        .limit(limits.max_rows)
        .select("doc_id", *aliases)
    )

    texts = docs.select("doc_id", text_bytes().alias("text")).filter(length("text") > 0)
    sort_key = seeded_hash(limits.seed, "order", "text", *aliases).alias("ticket")
    examples = stage_to_scratch(
        texts.join(broadcast(sampled), "doc_id")
        .select(sort_key, "text", *aliases)
        .distinct()
    )
    sample = _apply_byte_limit(examples, limits).sort_by("ticket")
    release_materialized(examples)
    values = {
        col: sample[alias].to_numpy()
        for col, alias in zip(columns, aliases, strict=True)
    }
    return sample["text"].to_pylist(), values


def _apply_byte_limit(examples: DataFrame, limits: SampleLimits) -> pa.Table:
    """Select examples in ``ticket`` order, skipping any that would exceed the byte limit."""
    sizes = (
        examples.select("ticket", length("text"))
        .orderBy("ticket")
        .limit(limits.max_rows)
    )
    remaining_bytes, selected = limits.max_bytes, []
    for sort_key, size in sizes.collect():
        if size <= remaining_bytes:
            remaining_bytes -= size
            selected.append({"ticket": sort_key})
    selected_keys = create_small_dataframe(
        examples.sparkSession, selected, "ticket bigint"
    )
    return examples.join(broadcast(selected_keys), "ticket", "left_semi").toArrow()
