"""Update selected orders in the fact tables, leaving all other rows unchanged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starloom.cleaning.feeds import CleanFeeds
from starloom.functions.dates import key_to_month
from starloom.operators.key_sets import KeySet
from starloom.operators.matching import union_all
from starloom.operators.quality import conform_to_schema
from starloom.operators.skew import HotKeys, detect_hot_keys
from starloom.plans.facts import build_campaign_fact, build_order_fact
from starloom.plans.schemas import FACTS
from starloom.plans.warehouse import Warehouse
from starloom.sources.tables import MONTH_COLUMN, materialize


class OrderScopedFeeds(CleanFeeds):
    """Order-level feeds filtered to `orders`, which must be materialized and distinct.

    `cleaned` maps feed names to clean rows that are already materialized.
    """

    def __init__(self, feeds: CleanFeeds, orders: DataFrame, **cleaned: DataFrame):
        super().__init__(feeds.spark)
        self._feeds = feeds
        self._cleaned = cleaned
        self._orders = KeySet(orders, "order_id")

    def clean(self, feed: str) -> DataFrame:
        df = self._cleaned[feed] if feed in self._cleaned else self._feeds.clean(feed)
        return self._orders.join(df, self._feeds.hot(feed))

    def values(self, feed: str, columns: Sequence[str]) -> DataFrame:
        if feed in self._cleaned:
            return self._cleaned[feed].select(*columns)
        return self._feeds.values(feed, columns)

    def _find_hot(self, feed: str, key: str) -> HotKeys:
        return self._feeds.hot(feed, key) and super()._find_hot(feed, key)


def replace_order_rows(
    warehouse: Warehouse, table: str, orders: DataFrame, rebuilt_df: DataFrame
) -> list[int]:
    """Replace the fact rows for `orders` with `rebuilt_df` and return the rewritten months.

    Unchanged orders keep their rows and surrogate keys, and only month partitions with a new or
    changed order are rewritten. A replay therefore writes nothing.
    """
    fact_df = warehouse.read(table)
    rebuilt_df = materialize(conform_to_schema(rebuilt_df, FACTS[table]))
    before_df = materialize(
        KeySet(orders, "order_id").join(fact_df).select(rebuilt_df.columns)
    )
    # Only existing orders can be unchanged, so exclude new orders from the comparison.
    existing_ids = materialize(before_df.select("order_id").distinct())
    after_df = (
        KeySet(existing_ids, "order_id").join(rebuilt_df).withColumn("copies", lit(1))
    )
    grouped_rows = (
        before_df.withColumn("copies", lit(-1))
        .unionByName(after_df)
        .groupBy(*rebuilt_df.columns)
    )
    diff_df = grouped_rows.agg(F.sum("copies").alias("surplus")).where("surplus != 0")
    changed_ids = materialize(diff_df.select("order_id").distinct())
    changed_keys = KeySet(changed_ids, "order_id")
    unchanged_keys = KeySet(
        materialize(existing_ids.join(changed_ids, "order_id", "anti")), "order_id"
    )

    upserts = union_all(unchanged_keys.others(rebuilt_df))
    affected_df = union_all([changed_keys.join(before_df), upserts]).withColumn(
        MONTH_COLUMN, key_to_month()
    )
    if months := collect_distinct_months(affected_df):
        passthrough_df, shuffled_df = changed_keys.others(
            fact_df.where(col(MONTH_COLUMN).isin(months))
        )
        warehouse.replace_months(
            table, union_all([shuffled_df, upserts]), months, passthrough_df
        )
    return months


def rebuild_rollups(warehouse: Warehouse, feeds: CleanFeeds, orders: DataFrame) -> None:
    """Rebuild the order and campaign rollups from the stored line items of `orders`."""
    if not warehouse.has("fact_orders"):
        return
    line_fact = warehouse.read("fact_line_item")
    hot_keys = detect_hot_keys(line_fact, "order_id")
    lines = KeySet(orders, "order_id").join(line_fact, hot_keys)
    rebuilt_df = build_order_fact(
        lines, OrderScopedFeeds(feeds, orders), warehouse.read("dim_campaign"), hot_keys
    )
    months = replace_order_rows(warehouse, "fact_orders", orders, rebuilt_df)
    if months and warehouse.has("fact_campaigns"):
        orders_in_months = warehouse.read("fact_orders").where(
            col(MONTH_COLUMN).isin(months)
        )
        warehouse.replace_months(
            "fact_campaigns", build_campaign_fact(orders_in_months), months
        )


def collect_distinct_months(df: DataFrame) -> list[int]:
    """Return the sorted distinct months; their low cardinality makes them safe to collect."""
    return sorted(
        row[MONTH_COLUMN] for row in df.select(MONTH_COLUMN).distinct().collect()
    )
