"""Tests for the state size of the streaming user features job."""

from cartlight.streaming import orders, upkeep
from tests.support import collect_sorted_tuples, write_tables


def test_state_does_not_store_a_row_per_user_product_pair(spark, tmp_path, out):
    lines = [(order, product, 2, 1) for order in (1, 2) for product in range(100)]
    tables = {"shop_orders": [(1, 5, 1, 3, 9), (2, 5, 2, 3, 9)], "prior_lines": lines}
    folder = write_tables(tmp_path, tables)
    streams = (upkeep.read_stream(spark, folder, name) for name in tables)
    job = orders.maintain_user_features(*streams, out)
    assert collect_sorted_tuples(job.wait()) == [(5, 2, 200, 100, 1.0, 2.0, 3.0, 9.0)]
    state_operators = [
        operator
        for batch in job.query.recentProgress
        for operator in batch["stateOperators"]
    ]
    assert sum(operator["numRowsUpdated"] for operator in state_operators) == 3


def test_order_is_written_as_one_aggregated_row(spark, tmp_path, out):
    lines = [(1, product % 30, 2, None) for product in range(100)]
    tables = {"shop_orders": [(1, 5, 1, 3, None)], "prior_lines": lines}
    folder = write_tables(tmp_path, tables)
    streams = (upkeep.read_stream(spark, folder, name) for name in tables)
    features = orders.maintain_user_features(*streams, out).wait()
    assert collect_sorted_tuples(features) == [(5, 1, 100, 30, None, 2.0, 3.0, None)]
    written_df = spark.read.parquet(f"{out}/purchases/0", mergeSchema=True)
    assert collect_sorted_tuples(
        written_df.select("order_id", "purchases").dropna()
    ) == [(1, 100)]
