"""Incrementally refresh the stored star schema with new data from any feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.cleaning.feeds import FEEDS, CleanFeeds, RawFeeds
from starloom.concurrency import run_concurrently
from starloom.functions.money import TOTAL_TYPE
from starloom.functions.text import trimmed_or_null
from starloom.incremental.members import merge_members, merge_versions
from starloom.incremental.orders import (
    OrderScopedFeeds,
    replace_order_rows,
    rebuild_rollups,
)
from starloom.operators.key_sets import KeySet
from starloom.operators.matching import union_all
from starloom.operators.skew import salted_join
from starloom.plans.dimensions import (
    VERSIONED_FEEDS,
    build_campaign_dimension,
    build_product_dimension,
)
from starloom.plans.lines import build_clean_line_source
from starloom.plans.warehouse import Warehouse, resolve_order_natural_keys
from starloom.sources.raw import FILE_ORDER
from starloom.sources.tables import materialize

_ORDER_FEEDS = (
    "orders",
    "line_products",
    "line_prices",
    "order_merchants",
    "order_delays",
    "order_campaigns",
)


def refresh_incrementally(
    spark: SparkSession, input_dir: str, output_dir: str, arrived_dir: str
) -> DataFrame:
    """Apply new data to a stored star schema, updating only affected dimension members and orders.

    `input_dir` contains all data received so far. `arrived_dir` contains the subset that is new
    since the last load, and may omit raw tables that have no new rows.
    """
    arrived = RawFeeds(spark, arrived_dir).empty_if_absent(*FEEDS)
    return apply_deliveries(
        Warehouse(spark, output_dir), RawFeeds(spark, input_dir), arrived
    )


def apply_deliveries(
    warehouse: Warehouse, feeds: CleanFeeds, arrived: RawFeeds
) -> DataFrame:
    """Commit the equivalent of a full refresh from `feeds`, preserving existing surrogate keys.

    `feeds` includes the `arrived` rows. Affected orders are rebuilt from all their rows rather
    than patched, so the operation is idempotent. Returns the order fact with natural keys, where
    `earlier_amount` is the total of the row's order before the refresh.
    """
    previous_totals = warehouse.read("fact_orders").groupBy("order_id")
    previous_totals = previous_totals.agg(
        F.sum("order_amount").cast(TOTAL_TYPE).alias("earlier_amount")
    )

    assigned = materialize(feeds.clean("order_merchants").drop(*FILE_ORDER))
    merge_history = partial(_merge_history, warehouse, feeds, arrived, assigned)
    merge_tasks = [partial(merge_history, member) for member in VERSIONED_FEEDS]
    affected_dfs = run_concurrently(
        warehouse.spark, [*merge_tasks, partial(_merge_campaigns, warehouse, feeds)]
    )
    affected_dfs.append(
        _find_referencing_orders(
            feeds, "line_products", arrived.clean("products"), "product_id"
        )
    )
    # Use raw rows, because a row that fails validation can still supersede an order's assignment.
    order_id_col = trimmed_or_null("order_id").alias("order_id")
    affected_dfs += [arrived.raw(feed).select(order_id_col) for feed in _ORDER_FEEDS]
    order_ids = materialize(
        union_all(df.select("order_id") for df in affected_dfs).dropna().distinct()
    )

    line_source = materialize(
        build_clean_line_source(
            OrderScopedFeeds(feeds, order_ids, order_merchants=assigned)
        )
    )
    _merge_products(warehouse, feeds, order_ids, line_source)
    line_items = warehouse.build("fact_line_item", feeds, line_source)
    replace_order_rows(warehouse, "fact_line_item", order_ids, line_items)
    rebuild_rollups(warehouse, feeds, order_ids)
    warehouse.commit()
    refreshed_orders = resolve_order_natural_keys(warehouse)
    return salted_join(
        refreshed_orders, previous_totals, "order_id", "left", feeds.hot("orders")
    )


def _merge_history(
    warehouse: Warehouse,
    feeds: CleanFeeds,
    arrived: CleanFeeds,
    assigned: DataFrame,
    member: str,
) -> DataFrame:
    """Merge an SCD Type 2 dimension and return the order rows that may reference a new version."""
    versions = arrived.clean(VERSIONED_FEEDS[member])
    natural_key = f"{member}_id"
    if member == "user":
        changes = merge_versions(warehouse, member, versions, arrived.clean("orders"))
        join_key = natural_key
    else:
        changed_members = KeySet(
            merge_versions(warehouse, member, versions), natural_key
        )
        affected_assignments = changed_members.join(
            assigned, feeds.hot("order_merchants", natural_key)
        )
        changes = materialize(affected_assignments.select("order_id", "changed_from"))
        join_key = "order_id"
    orders = KeySet(changes, join_key).join(
        feeds.clean("orders"), feeds.hot("orders", join_key)
    )
    return orders.where("transaction_date >= changed_from")


def _merge_campaigns(warehouse: Warehouse, feeds: CleanFeeds) -> DataFrame:
    """Merge `dim_campaign` and return the `order_campaigns` rows of changed campaigns."""
    changes = merge_members(
        warehouse, "dim_campaign", build_campaign_dimension(feeds.clean("campaigns"))
    )
    return _find_referencing_orders(feeds, "order_campaigns", changes, "campaign_id")


def _merge_products(
    warehouse: Warehouse,
    feeds: CleanFeeds,
    order_ids: DataFrame,
    line_source: DataFrame,
) -> None:
    """Merge `dim_product`, keeping late-arriving placeholders only while a line references them.

    Re-pairing an order's lines can remove the last reference to a placeholder.
    """
    placeholders = warehouse.read("dim_product").where("is_late").select("product_key")
    placeholder_lines = salted_join(
        warehouse.read("fact_line_item"), placeholders, "product_key"
    )
    referencing_lines = union_all(
        [placeholder_lines.join(order_ids, "order_id", "anti"), line_source]
    )
    merge_members(
        warehouse,
        "dim_product",
        build_product_dimension(feeds.clean("products"), referencing_lines),
    )


def _find_referencing_orders(
    feeds: CleanFeeds, feed: str, members: DataFrame, join_key: str
) -> DataFrame:
    member_ids = members.select(join_key).distinct()
    return salted_join(
        feeds.clean(feed), member_ids, join_key, hot_left=feeds.hot(feed, join_key)
    )
