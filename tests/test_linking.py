"""Tests for the cost of joining streamed order lines to their orders."""

from cartlight.streaming import jobs, linking
from tests.support import collect_sorted_tuples, write_tables
from tests.test_scale import get_query_plan


def test_only_unmatched_lines_are_aggregated(spark, tmp_path, out, monkeypatch, capsys):
    original_materialize = linking.materialize
    plans = []

    def record_plan_and_materialize(df):
        plans.append(get_query_plan(df, capsys))
        return original_materialize(df)

    monkeypatch.setattr(linking, "materialize", record_plan_and_materialize)
    tables = {
        "shop_orders": [(1, 5)],
        "prior_lines": [(1, 40), (1, 40), (2, 40), (2, 40)],
    }
    counts = jobs.stream_interaction_counts(spark, write_tables(tmp_path, tables), out)
    assert collect_sorted_tuples(counts) == [(5, 40, 2, None)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{out}/waiting").select("order_id", "purchases")
    ) == [(2, 2)]
    assert plans and not any("Aggregate" in plan for plan in plans)
