"""Tests for numbering duplicate rows with bounded partition sizes."""

import pytest
from pyspark.sql.functions import spark_partition_id

from cartlight.operators import sampling, sharding
from tests.support import collect_sorted_tuples
from tests.test_scale import get_query_plan


@pytest.mark.parametrize(("copies", "shuffles"), [(2, 1), (4_000, 2)])
def test_duplicates_are_counted_after_repartitioning(
    spark, monkeypatch, capsys, copies, shuffles
):
    monkeypatch.setattr(sharding, "ROWS_PER_TASK", 1_000)
    df = spark.range(1 - copies, 8_000, numPartitions=2).selectExpr(
        "if(id > 0, id, null) as id"
    )
    counts_df = sampling._count_duplicates(df, df.count())
    plan_tree = get_query_plan(counts_df, capsys).split("\n\n")[0]
    assert (
        plan_tree.count("Exchange") == shuffles
        and "Aggregate" not in plan_tree.split("Exchange")[-1]
    )
    assert (
        max(
            n
            for _, n in collect_sorted_tuples(
                counts_df.groupBy(spark_partition_id()).count()
            )
        )
        < 1_100
    )

    expected = [(n, 1) for n in range(1, 8_000)] + [
        (None, n + 1) for n in range(copies)
    ]
    assert collect_sorted_tuples(sampling.number_duplicates(df)) == expected
