"""Streaming jobs that serve and count recommendation requests.

Known users are sorted at startup, so each batch reads only the key ranges that cover its users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, size, window

from cartlight.models.stored import StoredModel
from cartlight.operators.lookup import prune_by_key_ranges
from cartlight.operators.requests import serve_requests, with_status
from cartlight.sources.keyed_table import AppendOnlyTable, KeyedTable
from cartlight.sources.scratch import materialize, write_table
from cartlight.streaming.upkeep import (
    StreamingTableJob,
    deduplicate_stream,
    upsert_transformed_batches,
)

_RESPONSE_SCHEMA = "request_id bigint, user_id bigint, status string, n_results bigint, product_ids array<bigint>"
_OUTCOME_SCHEMA = "hour_start timestamp, status string, n_requests bigint"


def keep_answering(
    requests: DataFrame, model: StoredModel, out_dir: str, every: str | None = None
) -> StreamingTableJob:
    """Deduplicate requests and append one response per request to the output table.

    Each batch's new requests are staged in ``inbox`` and served from there. Unlike the streaming
    plan, the resulting batch plan runs with AQE, which splits a skewed user's requests over tasks.
    """
    users = materialize(model.users.sort("user_id"))
    table = AppendOnlyTable(
        requests.sparkSession, f"{out_dir}/table", _RESPONSE_SCHEMA, ["request_id"]
    )

    def build_responses(batch_df: DataFrame) -> DataFrame:
        batch_df = write_table(batch_df, f"{out_dir}/inbox")
        batch_users = prune_by_key_ranges(users, batch_df, "user_id").join(
            batch_df.select("user_id").distinct(), "user_id"
        )
        batch_users = write_table(batch_users, f"{out_dir}/asking")
        responses = serve_requests(
            with_status(batch_df, batch_users), batch_users, model.catalogue
        )
        return responses.withColumn("n_results", size("product_ids"))

    return upsert_transformed_batches(
        deduplicate_stream(requests, ["request_id"]),
        build_responses,
        table,
        out_dir,
        every,
    )


def maintain_request_outcomes(
    requests: DataFrame, known_users: DataFrame, out_dir: str, every: str | None = None
) -> StreamingTableJob:
    """Maintain distinct request counts by UTC hour and status.

    Requests are pre-aggregated before the user lookup, reducing a hot user key to a few rows.
    """
    key = ["hour_start", "status"]
    request_sum = F.sum("n_requests").alias("n_requests")
    users = materialize(known_users.select("user_id").sort("user_id"))
    table = KeyedTable(
        requests.sparkSession, f"{out_dir}/table", _OUTCOME_SCHEMA, key, [request_sum]
    )

    def count_outcomes(batch_df: DataFrame) -> DataFrame:
        hour = window("requested_at", "1 hour")["start"].alias("hour_start")
        counts = batch_df.groupBy(hour, "user_id", "k").agg(
            count("*").alias("n_requests")
        )
        counts = write_table(counts, f"{out_dir}/inbox")
        return (
            with_status(counts, prune_by_key_ranges(users, counts, "user_id"))
            .groupBy(*key)
            .agg(request_sum)
        )

    return upsert_transformed_batches(
        deduplicate_stream(requests, ["request_id"]),
        count_outcomes,
        table,
        out_dir,
        every,
    )
