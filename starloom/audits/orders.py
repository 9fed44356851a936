"""Consistency audits between the order feed and the feeds that reference it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    expr,
    inline,
    lit,
    regexp_extract,
    struct,
    try_multiply,
    unix_date,
    when,
)

from starloom.cleaning.feeds import RawFeeds
from starloom.functions.dates import month_index, month_key
from starloom.operators.matching import union_with_label
from starloom.operators.skew import salted_join

REFERENCING_FEEDS = [
    "line_products",
    "line_prices",
    "order_delays",
    "order_campaigns",
    "order_merchants",
]

# Captures the delivery month from an order file name.
_DELIVERY_MONTH_PATTERN = r"\Aorder_data_([0-9]{4}-(?:0[1-9]|1[0-2]))"


def order_fanout_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report join fan-out factors for orders with duplicate header, delay or campaign rows.

    `line_copies` is the number of times each line appears in the line fact, and `amount_factor` the
    number of times its amount is counted in the order fact. The factor is null on 64-bit overflow.
    """
    feeds = RawFeeds(spark, input_dir)
    combined_df = union_with_label(
        "feed",
        {
            "order": feeds.clean("orders").select("order_id"),
            "delay": feeds.clean("order_delays").select("order_id"),
            "campaign": feeds.clean("order_campaigns").select("order_id", "availed"),
        },
    )
    count_exprs = [
        expr(f"count_if(feed = '{f}') AS {f}_rows")
        for f in ("order", "delay", "campaign")
    ]
    detail_fanout = expr("greatest(delay_rows, 1) * greatest(campaign_rows, 1)")
    amount_factor = try_multiply(
        try_multiply("line_copies", "order_rows"), detail_fanout
    )
    return (
        combined_df.groupBy("order_id")
        .agg(*count_exprs, expr("count_if(availed = 1) AS availed_rows"))
        .withColumn("line_copies", expr("order_rows * greatest(availed_rows, 1)"))
        .withColumn("amount_factor", amount_factor)
        .where("amount_factor > 1 OR amount_factor IS NULL")
    )


def orphan_reference_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each feed's references to unknown orders, and the known orders missing from it.

    All six feeds are counted per order in a single aggregation, which avoids skewed joins.
    """
    feeds = RawFeeds(spark, input_dir)
    order_id_dfs = {
        feed: feeds.clean(feed).select("order_id") for feed in REFERENCING_FEEDS
    }
    headers_df = feeds.checked("orders").select("order_id", "is_issue")
    per_order_df = (
        union_with_label("feed", {**order_id_dfs, "orders": headers_df})
        .groupBy("order_id")
        .agg(
            expr("count_if(NOT is_issue) > 0 AS is_known"),
            expr("count_if(is_issue) > 0 AS is_rejected"),
            *(
                expr(f"count_if(feed = '{feed}') AS {feed}")
                for feed in REFERENCING_FEEDS
            ),
        )
    )
    audit_structs = [
        struct(
            lit(feed).alias("feed"),
            expr(f"zeroifnull(sum({feed})) AS feed_rows"),
            expr(f"zeroifnull(sum(if(is_known, 0, {feed}))) AS orphan_rows"),
            expr(f"count_if({feed} > 0 AND NOT is_known) AS orphan_orders"),
            expr(
                f"count_if({feed} > 0 AND NOT is_known AND is_rejected) AS rejected_orders"
            ),
            expr(f"count_if({feed} = 0 AND is_known) AS uncovered_orders"),
        )
        for feed in REFERENCING_FEEDS
    ]
    return per_order_df.agg(array(*audit_structs).alias("audits")).select(
        inline("audits")
    )


def order_feed_disagreements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find order dates and arrival estimates that differ between operations and marketing."""
    feeds = RawFeeds(spark, input_dir)
    joined_df = salted_join(
        _get_reported_days(feeds.clean("orders"), "operations"),
        _get_reported_days(feeds.clean("order_campaigns"), "marketing"),
        ["order_id", "field_name"],
        hot_left=feeds.hot("orders"),
    )
    display_exprs = [
        f"""if(field_name = 'transaction_date', string(date_from_unix_date({source})), string({source}))
            AS {source}_value"""
        for source in ("operations", "marketing")
    ]
    return joined_df.where("operations != marketing").selectExpr(
        "order_id",
        "field_name",
        *display_exprs,
        "bigint(marketing) - operations AS gap_days",
    )


def late_order_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count order rows by how many months late they arrive, to size the reload lookback window."""
    month_text = regexp_extract("source_file", _DELIVERY_MONTH_PATTERN, 1)
    delivery_month = when(month_text != "", concat(month_text, lit("-01")).cast("date"))
    monthly_row_count = F.sum("order_rows").over(Window.partitionBy("delivery_month"))
    return (
        RawFeeds(spark, input_dir)
        .clean("orders")
        .withColumn("delivered", delivery_month)
        .groupBy(
            month_key("delivered").alias("delivery_month"),
            (month_index("delivered") - month_index("transaction_date")).alias(
                "months_late"
            ),
        )
        .agg(count("delivered").alias("order_rows"))
        .where("order_rows > 0")
        .withColumn("row_share", col("order_rows") / monthly_row_count)
    )


def _get_reported_days(df: DataFrame, value_col: str) -> DataFrame:
    """Unpivot a feed to its distinct values per order and field, expressed in days."""
    fields = ["transaction_date", "estimated_arrival_days"]
    days_df = df.withColumn("transaction_date", unix_date("transaction_date"))
    return days_df.unpivot("order_id", fields, "field_name", value_col).distinct()
