"""Order tables outside the star schema: totals without join fan-out, and dense surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, zeroifnull

from starloom.cleaning.feeds import CleanFeeds, RawFeeds
from starloom.functions.money import TOTAL_TYPE, line_value, percent_of, total
from starloom.operators.matching import get_latest_per_key
from starloom.operators.ordering import add_global_row_number
from starloom.operators.skew import salted_join
from starloom.plans.lines import paired_prices
from starloom.sources.files import resolve_output_folder
from starloom.sources.raw import FILE_ORDER
from starloom.sources.tables import write_table


def compute_order_totals(feeds: CleanFeeds) -> DataFrame:
    """Return one row per order: latest header, line totals, max delay and best availed discount."""
    amounts = (
        paired_prices(feeds)
        .groupBy("order_id")
        .agg(count("*").alias("line_count"), total(line_value()).alias("order_amount"))
    )
    orders = feeds.clean("orders").select(
        *FILE_ORDER, "order_id", "user_id", "date_key"
    )
    headers = get_latest_per_key(orders, ["order_id"], FILE_ORDER).drop(*FILE_ORDER)
    delays = (
        feeds.clean("order_delays")
        .groupBy("order_id")
        .agg(F.max("delay_in_days").alias("delay_in_days"))
    )
    discount = zeroifnull(percent_of("order_amount", "discount_pct")).cast(TOTAL_TYPE)
    return (
        headers.join(amounts, "order_id")
        .join(delays, "order_id", "left")
        .join(_select_best_used_campaign(feeds), "order_id", "left")
        .withColumn("discount_amount", discount)
    )


def load_order_totals_without_fanout(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write order totals that, unlike the order fact, aren't inflated by duplicate feed rows."""
    path = f"{resolve_output_folder(spark, output_dir)}/order_totals"
    return write_table(compute_order_totals(RawFeeds(spark, input_dir)), path).rows


def dense_surrogate_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign clean order rows a gapless `order_key`, ordered by date, id and file position."""
    orders = RawFeeds(spark, input_dir).clean("orders")
    return add_global_row_number(
        orders.select(*FILE_ORDER, "order_id", "transaction_date"),
        ["transaction_date", "order_id", *FILE_ORDER],
        "order_key",
    )


def _select_best_used_campaign(feeds: CleanFeeds) -> DataFrame:
    availed = (
        feeds.clean("order_campaigns")
        .where("availed = 1")
        .select("order_id", "campaign_id")
    )
    discounts = feeds.clean("campaigns").select("campaign_id", "discount_pct").dropna()
    return (
        salted_join(availed, discounts, "campaign_id")
        .groupBy("order_id")
        .agg(expr("min(struct(-discount_pct, campaign_id, discount_pct)) AS best"))
        .select("order_id", "best.campaign_id", "best.discount_pct")
    )
