"""Reporting interface to the star schema: facts joined with only the requested attributes.

Attributes are named `<member>_<column>`, such as `user_state`, `staff_job_level` or
`product_type`, and hold the value as of the sale. Requesting any attribute of a member also
includes its id (`merchant_id`, `staff_id` or `product_id`). This applies to version attributes
too, such as `merchant_version`, which is 0 for the unknown member. Requesting a product attribute
also includes `line_number`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from starloom.cleaning.feeds import CleanFeeds, RawFeeds
from starloom.functions.dates import key_to_date
from starloom.functions.money import multiply_by_counts
from starloom.operators.matching import join_best_match
from starloom.operators.skew import NO_HOT_KEYS, HotKeys, detect_hot_keys, salted_join
from starloom.operators.versions import join_version_as_of
from starloom.plans.dimensions import (
    UNKNOWN,
    VERSIONED_FEEDS,
    build_campaign_dimension,
    add_user_attributes,
    build_member_history,
)
from starloom.plans.facts import (
    deduplicate_with_counts,
    build_order_fact,
    resolve_member_version,
)
from starloom.plans.lines import (
    detect_hot_line_orders,
    get_order_headers,
    pair_order_lines,
    paired_prices,
    with_merchant_and_staff,
    with_used_campaigns,
)
from starloom.plans.warehouse import Warehouse
from starloom.sources.raw import FILE_ORDER
from starloom.sources.tables import materialize


class StarSchema(Protocol):
    """The facts and dimensions that reports read."""

    def lines(self, *attributes: str) -> DataFrame:
        """Return the line fact with the requested attributes."""

    def orders(self, *attributes: str) -> DataFrame:
        """Return the order fact with the requested attributes."""

    def facts(self) -> tuple[DataFrame, DataFrame]:
        """Return the line and order facts, computing their shared input only once."""

    def versions(self, member: str) -> DataFrame:
        """Return all user, merchant or staff versions that came from the source feed."""

    def campaigns(self) -> DataFrame:
        """Return the campaign dimension."""


def open_star_schema(spark: SparkSession, folder: str) -> StarSchema:
    """Open the latest committed star schema in `folder`, or derive one from its raw feeds."""
    warehouse = Warehouse(spark, folder)
    if warehouse.has("fact_line_item"):
        return StoredStarSchema(warehouse)
    return DerivedStarSchema(RawFeeds(spark, folder))


class StoredStarSchema:
    """A star schema backed by a loaded warehouse. Attributes are joined on surrogate keys."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    def lines(self, *attributes: str) -> DataFrame:
        return self._described(self._warehouse.read("fact_line_item"), attributes)

    def orders(self, *attributes: str) -> DataFrame:
        return self._described(self._warehouse.read("fact_orders"), attributes)

    def facts(self) -> tuple[DataFrame, DataFrame]:
        return self.lines(), self.orders()

    def versions(self, member: str) -> DataFrame:
        return self._warehouse.read(f"dim_{member}").where("row_no IS NOT NULL")

    def campaigns(self) -> DataFrame:
        return self._warehouse.read("dim_campaign")

    def _described(self, fact: DataFrame, attributes: Sequence[str]) -> DataFrame:
        missing_attributes = [name for name in attributes if name not in fact.columns]
        enriched = fact
        for member in (*VERSIONED_FEEDS, "product"):
            if names := _filter_member_attributes(member, missing_attributes):
                dimension, key = self._warehouse.read(f"dim_{member}"), f"{member}_key"
                lookup = dimension.selectExpr(
                    key,
                    *(f"{_resolve_attribute_column(dimension, n)} {n}" for n in names),
                )
                enriched = salted_join(
                    enriched, lookup, key, "left", detect_hot_keys(fact, key)
                )
        return enriched


class DerivedStarSchema:
    """A star schema computed on demand from the feeds: the same rows, without surrogate keys.

    Only the feeds needed for the requested attributes are read, and dimension lookups run once
    per order rather than per line.
    """

    def __init__(
        self,
        feeds: CleanFeeds,
        get_prices: Callable[[CleanFeeds], DataFrame] = paired_prices,
    ):
        self._feeds = feeds
        self._prices = get_prices

    def lines(self, *attributes: str) -> DataFrame:
        feeds = self._feeds
        order_hot_keys = self._feeds.hot("orders")
        headers = self._assigned(get_order_headers(feeds), attributes, order_hot_keys)
        headers = self._described(
            with_used_campaigns(headers, feeds, order_hot_keys), attributes
        )
        needs_products = bool(_filter_member_attributes("product", attributes))
        lines = pair_order_lines(feeds) if needs_products else self._prices(feeds)
        joined = salted_join(
            lines.where("line_amount IS NOT NULL"),
            headers,
            "order_id",
            hot_left=(
                detect_hot_line_orders(feeds)
                if needs_products
                else feeds.hot("line_prices")
            ),
            hot_right=order_hot_keys | feeds.hot("order_campaigns"),
        )
        return self._with_products(joined) if needs_products else joined

    def orders(self, *attributes: str) -> DataFrame:
        fact = build_order_fact(
            self._line_totals(attributes), self._feeds, self.campaigns(), NO_HOT_KEYS
        )
        return self._described(fact, attributes)

    def facts(self) -> tuple[DataFrame, DataFrame]:
        prices = materialize(self._prices(self._feeds).drop(*FILE_ORDER))
        star = DerivedStarSchema(self._feeds, lambda _: prices)
        return star.lines(), star.orders()

    def versions(self, member: str) -> DataFrame:
        history = build_member_history(self._feeds, member)
        return add_user_attributes(history) if member == "user" else history

    def campaigns(self) -> DataFrame:
        return build_campaign_dimension(self._feeds.clean("campaigns"))

    def _line_totals(self, attributes: Sequence[str]) -> DataFrame:
        """Sum line amounts per order, user and day, using duplicate counts to avoid fan-out."""
        feeds = self._feeds
        availed_by_order = (
            feeds.clean("order_campaigns").where("availed = 1").groupBy("order_id")
        )
        totals = (
            self._prices(feeds)
            .groupBy("order_id")
            .agg(F.sum("line_amount").alias("once"))
            .where("once IS NOT NULL")
            .join(
                availed_by_order.agg(count("*").alias("used_offers")),
                "order_id",
                "left",
            )
        )
        return salted_join(
            self._assigned(totals, attributes, NO_HOT_KEYS),
            deduplicate_with_counts(feeds, "orders", ["user_id", "date_key"]),
            "order_id",
            hot_left=NO_HOT_KEYS,
            hot_right=feeds.hot("orders"),
        ).withColumn(
            "line_amount", multiply_by_counts("once", "orders_rows", "used_offers")
        )

    def _assigned(
        self, orders: DataFrame, attributes: Sequence[str], hot_keys: HotKeys
    ) -> DataFrame:
        if _filter_member_attributes(
            "merchant", attributes
        ) or _filter_member_attributes("staff", attributes):
            return with_merchant_and_staff(orders, self._feeds, hot_keys)
        return orders

    def _described(self, df: DataFrame, attributes: Sequence[str]) -> DataFrame:
        for member in VERSIONED_FEEDS:
            if names := _filter_member_attributes(member, attributes):
                history = self.versions(member)
                columns = {
                    name: _resolve_attribute_column(history, name) for name in names
                }
                if member == "user":
                    # Users missing from the feed get a placeholder member, so their id is preserved.
                    hot_keys = self._feeds.hot("orders", "user_id")
                    df = join_version_as_of(
                        df, history, "user_id", key_to_date(), columns, hot_keys
                    )
                else:
                    hot_keys = self._feeds.hot("order_merchants", f"{member}_id")
                    df = resolve_member_version(df, history, member, columns, hot_keys)
        return df

    def _with_products(self, lines: DataFrame) -> DataFrame:
        enriched = join_best_match(
            lines,
            self._feeds.clean("products"),
            key="product_id",
            prefer="product_name",
            newest="row_no",
            columns={"listed_name": "product_name", "product_type": "product_type"},
            hot=self._feeds.hot("line_products", "product_id"),
        )
        coalesced_columns = {
            "product_name": coalesce("listed_name", "product_name"),
            "product_type": coalesce("product_type", lit(UNKNOWN)),
        }
        return enriched.withColumns(coalesced_columns).drop("listed_name")


def _filter_member_attributes(member: str, attributes: Sequence[str]) -> list[str]:
    return [name for name in attributes if name.startswith(f"{member}_")]


def _resolve_attribute_column(dimension: DataFrame, attribute: str) -> str:
    """Map an attribute to its dimension column: `user_state` to `state`, `user_type` unchanged."""
    return attribute if attribute in dimension.columns else attribute.split("_", 1)[1]
