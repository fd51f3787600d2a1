"""Negative sampling: for each purchased item, draw items that the user never purchased.

A user's unpurchased items are their *candidates*, which are never enumerated. Draw j selects a
candidate index through a seeded permutation, and that index is mapped to an item by skipping the
purchased items below it. There is no rejection sampling, and the cost scales with the number of
draws, not with users times items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    sequence,
    sqrt,
    when,
)

from cartlight.functions.columns import seeded_hash
from cartlight.operators.sampling import DEFAULT_SEED
from cartlight.operators.sharding import repartition_by_row_count
from cartlight.operators.vocabulary import Vocabulary
from cartlight.sources.scratch import materialize

# Maximum number of a user's purchased items in one window partition.
ITEMS_PER_BLOCK = 1 << 18

_PERMUTATION_ROUNDS = 8


def label_pairs(
    pairs: DataFrame,
    vocabulary: Vocabulary,
    per_positive: int = 1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return (user_idx, item_idx, label): 1 for distinct purchased ``pairs``, 0 for negatives.

    The vocabulary may be built from other purchases. Pairs with out-of-vocabulary ids are dropped.
    """
    positives = vocabulary.encode(pairs).select("user_idx", "item_idx")
    n_items = vocabulary.sizes["item"]
    negatives = sample_negatives(
        positives, "user_idx", n_items, per_positive, seed, pairs.count()
    )
    return positives.selectExpr("*", "1L as label").unionByName(
        negatives.selectExpr("user_idx", "item_idx", "0L as label")
    )


def sample_negatives(
    positives: DataFrame,
    user: str,
    n_items: int,
    per_positive: int = 1,
    seed: int = DEFAULT_SEED,
    n_positives: int | None = None,
) -> DataFrame:
    """Return (``user``, draw_no, item_idx) with ``per_positive`` uniform draws for each positive.

    ``positives`` are distinct (``user``, item_idx) pairs with items indexed 0 to ``n_items`` - 1.
    Sampling is without replacement unless a user has too few candidates; a user who purchased
    every item gets no negatives. ``n_positives`` sets the task count and is computed if omitted.
    """
    if per_positive < 0:
        raise ValueError("the number of negatives per positive cannot be negative")
    markers = positives.selectExpr(user, "item_idx as place", "0L as draw_no")
    if n_items <= ITEMS_PER_BLOCK:
        n_positives = positives.count() if n_positives is None else n_positives
        # The same task sorts a user's positives, then sorts them again together with the draws.
        markers = repartition_by_row_count(
            markers, n_positives * (2 + per_positive), user
        )
    # Keep each positive as a marker row (draw 0), positioned at the number of candidates below it.
    slots = (
        _count_markers(markers, user, n_items)
        .filter(col("markers") < n_items)
        .select("*", explode(sequence(lit(0), lit(per_positive))).alias("slot"))
        .select(
            user,
            expr(f"if(slot = 0, 0, (passed - 1) * {per_positive} + slot) as draw_no"),
            expr("place - passed + 1 as place"),
            expr(f"{n_items} - markers as candidates"),
            expr(f"markers * {per_positive} as draws"),
            seeded_hash(seed, "negatives", user).alias("user_key"),
        )
    )
    sampled = _pick_candidates(slots).select(user, "place", "draw_no")
    draws = _count_markers(sampled, user, n_items).filter("draw_no > 0")
    return draws.selectExpr(user, "draw_no", "place + passed as item_idx")


def _pick_candidates(slots: DataFrame) -> DataFrame:
    """Set each draw's ``place`` to a candidate index.

    The permutation alternates a Feistel round on the largest square within ``candidates`` with a
    rotation of the whole range; the first rotation may also reverse it. Every step is a bijection,
    so permuted draws never collide.
    """

    def hash_sql(*values: object) -> str:
        return (
            f"shiftrightunsigned(xxhash64(user_key, {', '.join(map(str, values))}), 2)"
        )

    start = f"""case when draw_no = 0 then place
                     when draws <= candidates then draw_no - 1
                     else {hash_sql(-1, "draw_no")} % candidates end"""
    slots = slots.withColumns(
        {
            "place": expr(start),
            "edge": floor(sqrt("candidates")),
            "is_permuted": expr("draw_no > 0 and draws <= candidates"),
        }
    )
    for step in range(_PERMUTATION_ROUNDS):
        feistel = f"place % edge * edge + (place div edge + {hash_sql(step, 'place % edge')}) % edge"
        sign = f"({hash_sql(-2)} % 2 * 2 - 1)" if step == 0 else 1
        rotated = (
            f"({hash_sql(step)} + {sign} * if(place < edge * edge, {feistel}, place))"
        )
        slots = slots.withColumn(
            "place", expr(f"if(is_permuted, {rotated} % candidates, place)")
        )
    return slots


def _count_markers(df: DataFrame, user: str, n_items: int) -> DataFrame:
    """Add per-user marker counts: total (``markers``) and cumulative by ``place`` (``passed``)."""
    is_marker = when(col("draw_no") == 0, 1)
    if n_items <= ITEMS_PER_BLOCK:
        running = Window.partitionBy(user).orderBy("place")
        full = running.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        counts = {
            "passed": count(is_marker).over(running),
            "markers": count(is_marker).over(full),
        }
        return df.withColumns(counts)

    df = materialize(df)
    position_counts = materialize(
        df.groupBy(user, "place")
        .agg(count(is_marker).alias("here"))
        .withColumn("block", expr(f"place div {ITEMS_PER_BLOCK}"))
    )
    user_window = Window.partitionBy(user)
    block_offsets = (
        position_counts.groupBy(user, "block")
        .agg(F.sum("here").alias("inside"))
        .select(
            user,
            "block",
            (F.sum("inside").over(user_window.orderBy("block")) - col("inside")).alias(
                "before"
            ),
            F.sum("inside").over(user_window).alias("markers"),
        )
    )
    block_running_total = F.sum("here").over(
        Window.partitionBy(user, "block").orderBy("place")
    )
    marker_counts = position_counts.join(block_offsets, [user, "block"]).select(
        user, "place", (col("before") + block_running_total).alias("passed"), "markers"
    )
    return df.join(marker_counts, [user, "place"])
