"""Tests for writing a table partitioned by a column."""

import pytest

from cartlight.sources.scratch import write_table
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize("partitions", [3, 20])
def test_partitioned_write_has_no_sort_in_plan(spark, out, partitions):
    query = f"select id, id % {partitions} as part from range(0, 100, 1, 2)"
    written_df = write_table(spark.sql(query), out, partition_by="part")
    assert collect_sorted_tuples(written_df) == [
        (n, n % partitions) for n in range(100)
    ]

    spark.read.schema(written_df.schema).parquet(out).createOrReplaceTempView("parts")
    (plan,) = spark.sql(f"explain insert into parts {query}").first()
    assert "WriteFiles" in plan and "Sort" not in plan
