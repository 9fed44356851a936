"""Streaming jobs for order files.

No watermark is set: it would drop files that arrive months late, and dates mistyped by decades
would advance it too far. Each job processes new input and returns its output table. When rerun
with the same `output_dir`, it resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    when,
    zeroifnull,
)

from starloom.cleaning.feeds import FEEDS, RawFeeds
from starloom.operators.matching import union_all
from starloom.operators.skew import HotKeys, detect_hot_keys, salted_join
from starloom.operators.versions import (
    HISTORY_COLUMNS,
    join_version_as_of,
    classify_version_match,
)
from starloom.plans.dimensions import build_member_history
from starloom.sources.batches import AppendTable, UpsertTable
from starloom.sources.files import resolve_output_folder
from starloom.sources.raw import FILE_ORDER, stream_raw
from starloom.sources.tables import materialize
from starloom.streaming.history import run_with_history
from starloom.streaming.runner import run_batches, aggregate_running_totals

_ORDERS = FEEDS["orders"]
_DELAYS = FEEDS["order_delays"]


def stream_clean_orders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append clean orders, deduplicated across all batches, and quarantine rows with issues."""
    folder = f"{resolve_output_folder(spark, output_dir)}/streams/clean_orders"
    flagged_df = _ORDERS.checked(stream_raw(spark, input_dir, "raw_orders"))
    projected_df = flagged_df.select(*_ORDERS.required, "date_key")
    clean_table = AppendTable(spark, f"{folder}/clean", projected_df.schema)
    issues_table = AppendTable(spark, f"{folder}/issues", flagged_df.schema)
    # Null the source position of clean rows so they deduplicate; issue rows keep it to stay distinct.
    orders_df = flagged_df.withColumns(
        {c: when(col("is_issue"), col(c)) for c in FILE_ORDER}
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = materialize(batch_df.where("is_new"))
        clean_table.append(new_df.where("NOT is_issue"), batch_id)
        issues_table.append(new_df.where("is_issue"), batch_id)

    run_batches(
        aggregate_running_totals(orders_df, orders_df.columns), folder, write_batch
    )
    return clean_table.read()


def stream_daily_orders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily order counts, exact distinct buyer counts and estimated arrival statistics.

    The state holds running totals per day and an entry per (day, buyer) pair. Each micro-batch adds
    newly seen buyers to the stored count, so its cost doesn't grow with the history.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/streams/daily_orders"
    daily_table = UpsertTable(
        spark,
        f"{folder}/days",
        """transaction_date date, order_rows bigint, buyer_count bigint,
        mean_estimated_days double, max_estimated_days int""",
        key=["transaction_date"],
    )
    aggregates = {
        "order_rows": count("*"),
        "mean_estimated_days": avg("estimated_arrival_days"),
        "max_estimated_days": F.max("estimated_arrival_days"),
    }
    orders_df = _ORDERS.clean(stream_raw(spark, input_dir, "raw_orders"))
    # Aggregate each order twice: under its buyer, and under a null `user_id` for the daily rollup.
    updates_df = aggregate_running_totals(
        orders_df.withColumn("user_id", explode(array("user_id", lit(None)))),
        ["transaction_date", "user_id"],
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_updates_df = batch_df.groupBy("transaction_date").agg(
            expr("count_if(user_id IS NOT NULL AND is_new) AS new_buyers"),
            *(
                expr(f"max({name}) FILTER (WHERE user_id IS NULL) AS {name}")
                for name in aggregates
            ),
        )
        existing_df = daily_table.read(before=batch_id).select(
            "transaction_date", "buyer_count"
        )
        buyer_count = zeroifnull("buyer_count") + col("new_buyers")
        merged_df = daily_updates_df.join(
            existing_df, "transaction_date", "left"
        ).withColumn("buyer_count", buyer_count)
        daily_table.upsert(merged_df, batch_id)

    run_batches(updates_df, folder, write_batch)
    return daily_table.read()


def stream_orders_user_lookup(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each incoming clean order, enriched with the user version as of its transaction date."""
    folder = f"{resolve_output_folder(spark, output_dir)}/streams/orders_with_users"
    user_columns = {
        "user_row_no": "row_no",
        "user_type": "user_type",
        "user_state": "state",
    }
    users_df = build_member_history(RawFeeds(spark, input_dir), "user")
    history_df = materialize(
        users_df.select("user_id", *HISTORY_COLUMNS, *user_columns.values())
    )
    enriched_table = AppendTable(
        spark,
        f"{folder}/rows",
        """source_file string, row_no bigint, order_id string, user_id string,
        transaction_date date, match_kind string, user_row_no bigint, user_type string,
        user_state string""",
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        joined_df = join_version_as_of(
            _ORDERS.clean(batch_df),
            history_df,
            "user_id",
            col("transaction_date"),
            {**user_columns, "version_from": "effective_from"},
            detect_hot_keys(batch_df, "user_id", prepare=_ORDERS.clean),
        )
        match_kind = classify_version_match(
            "transaction_date", "version_from", "late_member"
        )
        enriched_table.append(joined_df.withColumn("match_kind", match_kind), batch_id)

    run_batches(stream_raw(spark, input_dir, "raw_orders"), folder, write_batch)
    return enriched_table.read()


def stream_orders_with_delays(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join orders to delay reports, appending each match as soon as both sides have arrived.

    A match can arrive at any time, so both sides are retained indefinitely, sorted by `order_id`.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/streams/orders_with_delays"
    stream_df = union_all(
        [
            _ORDERS.clean(stream_raw(spark, input_dir, "raw_orders")).select(
                *_ORDERS.required
            ),
            _DELAYS.clean(stream_raw(spark, input_dir, "raw_order_delays")),
        ]
    )
    matches_table = AppendTable(
        spark,
        f"{folder}/rows",
        f"{stream_df.schema.toDDL()}, total_days bigint, is_delayed boolean",
    )

    def write_batch(history_df: DataFrame, _hot_keys: HotKeys, batch_id: int) -> None:
        new_df = history_df.where("is_new")
        previous_df = history_df.where("NOT is_new")
        matches_table.append(
            union_all(
                [_join_delays(new_df, history_df), _join_delays(previous_df, new_df)]
            ),
            batch_id,
        )

    backlog = RawFeeds(spark, input_dir)
    hot_keys = backlog.hot("orders") | backlog.hot("order_delays")
    run_with_history(stream_df, "order_id", folder, hot_keys, write_batch)
    return matches_table.read()


def _join_delays(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Join the orders in `left_df` to the delay reports in `right_df` on `order_id`."""
    orders_df = left_df.where("user_id IS NOT NULL").select(*_ORDERS.required)
    delays_df = right_df.where("delay_in_days IS NOT NULL").select(*_DELAYS.required)
    joined_df = salted_join(
        orders_df,
        delays_df,
        "order_id",
        hot_right=detect_hot_keys(delays_df, "order_id"),
    )
    return joined_df.selectExpr(
        "*",
        "bigint(estimated_arrival_days) + delay_in_days AS total_days",
        "delay_in_days > 0 AS is_delayed",
    )
