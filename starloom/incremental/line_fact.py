"""Incrementally load new and late-arriving order files into the fact tables, by month partition."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starloom.cleaning.feeds import RawFeeds
from starloom.concurrency import run_concurrently
from starloom.functions.dates import key_to_month, month_key, parse_date
from starloom.functions.money import total
from starloom.functions.text import trimmed_or_null
from starloom.incremental.orders import collect_distinct_months, rebuild_rollups
from starloom.operators.key_sets import KeySet
from starloom.operators.ordering import add_surrogate_keys
from starloom.plans.dimensions import (
    infer_late_arriving_products,
    infer_late_arriving_users,
)
from starloom.plans.lines import build_clean_line_source
from starloom.plans.schemas import key_column
from starloom.plans.warehouse import Warehouse
from starloom.sources.files import checkpoint
from starloom.sources.tables import MONTH_COLUMN, materialize


def reload_fact_months(
    spark: SparkSession, input_dir: str, output_dir: str, first_new_file: str
) -> DataFrame:
    """Load order files from `first_new_file` onward, rewriting only the affected months.

    Returns, for each month of the line item fact, the row counts before and after the load, the
    total amount, and whether the partition was rewritten.
    """
    feeds = RawFeeds(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    summary_before = checkpoint(_summarise_months(warehouse))
    new_orders = feeds.where("orders", col("source_file") >= first_new_file).clean(
        "orders"
    )
    reload_line_months(warehouse, feeds, new_orders)
    rebuild_rollups(
        warehouse, feeds, materialize(new_orders.select("order_id").distinct())
    )
    warehouse.commit()
    baseline = summary_before.selectExpr(
        MONTH_COLUMN, "rows AS rows_before", "a_file AS file_before"
    )
    comparison = _summarise_months(warehouse).join(baseline, MONTH_COLUMN, "left")
    return comparison.selectExpr(
        MONTH_COLUMN,
        "coalesce(rows_before, 0) AS rows_before",
        "rows AS rows_after",
        "amount AS amount_after",
        "NOT a_file <=> file_before AS was_rewritten",
    )


def reload_line_months(
    warehouse: Warehouse, feeds: RawFeeds, new_orders: DataFrame
) -> None:
    """Rewrite the line item fact's month partitions that gain rows from the clean `new_orders`.

    `feeds` holds all data received so far, including `new_orders`. Each month is rebuilt from all
    its orders and overwritten only if its row count has changed, so a replay writes nothing.
    """
    months = collect_distinct_months(
        new_orders.select(key_to_month().alias(MONTH_COLUMN))
    )
    affected_feeds = _filter_feeds_by_month(feeds, months)
    source = materialize(build_clean_line_source(affected_feeds))
    _add_placeholders(warehouse, affected_feeds.clean("orders"), source)

    existing_df = warehouse.read("fact_line_item").where(col(MONTH_COLUMN).isin(months))
    rebuilt_counts = source.groupBy(key_to_month().alias(MONTH_COLUMN)).count()
    if changed_months := collect_distinct_months(
        rebuilt_counts.subtract(existing_df.groupBy(MONTH_COLUMN).count())
    ):
        lines = warehouse.build(
            "fact_line_item", feeds, source.where(key_to_month().isin(changed_months))
        )
        warehouse.replace_months("fact_line_item", lines, changed_months)


def _filter_feeds_by_month(feeds: RawFeeds, months: list[int]) -> RawFeeds:
    """Filter the feeds to the orders in the given months.

    Line items and assignments of other orders are pruned by order id at scan time. The few false
    positives that may pass are also paired, then dropped because they have no order header.
    """
    feeds = feeds.where(
        "orders", month_key(parse_date("transaction_date")).isin(months)
    )
    order_keys = KeySet(
        materialize(feeds.clean("orders").select("order_id")), "order_id"
    )
    for feed in ("line_products", "line_prices", "order_merchants"):
        feeds = feeds.replace(
            feed, order_keys.candidates(feeds.raw(feed), trimmed_or_null("order_id"))
        )
    return feeds


def _add_placeholders(
    warehouse: Warehouse, orders: DataFrame, source: DataFrame
) -> None:
    users = warehouse.read("dim_user")
    products = warehouse.read("dim_product")
    inferred_products = infer_late_arriving_products(
        source, products.where("NOT is_late")
    )
    placeholders = {
        "dim_user": infer_late_arriving_users(orders, users.where("user_key > 0")),
        "dim_product": inferred_products.join(
            products, ["product_id", "product_name"], "anti"
        ),
    }
    steps = [
        partial(_append_dimension_members, warehouse, table, members)
        for table, members in placeholders.items()
    ]
    run_concurrently(warehouse.spark, steps)


def _append_dimension_members(
    warehouse: Warehouse, table: str, members: DataFrame
) -> None:
    """Append members to a dimension, assigning surrogate keys above its current maximum."""
    members = checkpoint(members)
    if not members.isEmpty():
        key = key_column(table)
        max_key = warehouse.largest_key(table)
        warehouse.append(
            table, add_surrogate_keys(members, members.columns, key, above=max_key)
        )


def _summarise_months(warehouse: Warehouse) -> DataFrame:
    """Return each month's row count, total amount and one file name, which changes on rewrite."""
    return (
        warehouse.read("fact_line_item")
        .groupBy(MONTH_COLUMN)
        .agg(
            count("*").alias("rows"),
            total("line_amount").alias("amount"),
            F.min("_metadata.file_name").alias("a_file"),
        )
    )
