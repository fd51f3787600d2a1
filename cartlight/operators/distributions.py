"""Exact summary statistics and histograms for a column named ``value``.

``describe`` and ``histogram`` use the optional ``times`` column as a frequency weight.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    least,
    lit,
    percentile,
    sqrt,
    stddev_samp,
    when,
)

from cartlight.functions.columns import ratio, total
from cartlight.operators.ordering import with_position
from cartlight.sources.scratch import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def describe_counts(values: DataFrame, **conditions: Column) -> DataFrame:
    """Summarize group sizes in one row: n, mean, std, minimum, interpolated quartiles and maximum.

    Each named condition adds the count and share of matching values. Spark's exact percentile
    keeps a counter per distinct value, which is safe here: groups with N rows in total have
    fewer than sqrt(2N) + 1 distinct sizes. For any other values use ``describe``.
    """
    value = col("value").cast("double")
    quartiles = percentile(value, list(QUARTILES.values()))
    return values.agg(
        count(value).alias("n"),
        avg(value).alias("mean"),
        stddev_samp(value).alias("std"),
        F.min(value).alias("minimum"),
        *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
        F.max(value).alias("maximum"),
        *_shares(conditions, when(value.isNotNull(), 1)),
    )


def describe(values: DataFrame, **conditions: Column) -> DataFrame:
    """Compute the same statistics as ``describe_counts`` for finite values of any cardinality."""
    ranked = with_position(_count_values(values), ["value"], running_total_of="n")
    value, weight = col("value"), col("n")
    n, mean = ranked.agg(
        total(weight), ratio(F.sum(value * weight), F.sum(weight))
    ).first()

    def value_at(position: int) -> Column:
        return F.min(when(col("running_total") > position, value))

    def quantile(probability: float) -> Column:
        position = probability * (n - 1)
        lower = value_at(math.floor(position))
        upper = value_at(math.ceil(position))
        return lower + (upper - lower) * (position % 1)

    sum_of_squares = F.sum((value - lit(mean)) ** 2 * weight)
    return ranked.agg(
        total(weight).alias("n"),
        lit(mean).cast("double").alias("mean"),
        sqrt(ratio(sum_of_squares, lit(n - 1))).alias("std"),
        F.min(value).alias("minimum"),
        *(quantile(probability).alias(name) for name, probability in QUARTILES.items()),
        F.max(value).alias("maximum"),
        *_shares(conditions, weight),
    )


def histogram(values: DataFrame, bins: int, edge_slack: float = 0.0) -> DataFrame:
    """Return (bin, bin_start, bin_end, n) for ``bins`` equal-width bins over the value range.

    A value on an inner edge belongs to the upper bin. To tolerate rounding errors, values up to
    ``edge_slack`` bin widths below an edge are treated as on it. Empty input produces no rows.
    """
    frequencies = materialize(_count_values(values))
    low, high = frequencies.agg(F.min("value"), F.max("value")).first()
    all_bins = values.sparkSession.range(0, 0 if low is None else bins, numPartitions=1)
    if low == high:
        low, high = (low or 0.0) - 0.5, (high or 0.0) + 0.5

    def bin_edge(index: Column) -> Column:
        return low + index * (high - low) / bins

    bin_index = floor(bins * (col("value") - low) / (high - low) + edge_slack)
    return (
        frequencies.select(least(bin_index, lit(bins - 1)).alias("bin"), "n")
        .unionByName(all_bins.selectExpr("id as bin", "0L as n"))
        .groupBy("bin")
        .agg(
            bin_edge(col("bin")).alias("bin_start"),
            bin_edge(col("bin") + 1).alias("bin_end"),
            F.sum("n").alias("n"),
        )
    )


def _count_values(values: DataFrame) -> DataFrame:
    n = F.sum("times") if "times" in values.columns else count("*")
    non_null = values.filter("value is not null")
    return non_null.groupBy(col("value").cast("double").alias("value")).agg(
        n.alias("n")
    )


def _shares(conditions: dict[str, Column], weight: Column) -> list[Column]:
    columns = []
    for name, condition in conditions.items():
        n_matching = total(when(condition, weight))
        columns += [
            n_matching.alias(name),
            ratio(n_matching, F.sum(weight)).alias(f"{name}_share"),
        ]
    return columns
