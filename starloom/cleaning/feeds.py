"""Definitions of the eleven feeds: source tables, type casting and validation rules."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from starloom.cleaning import campaigns, members, transactions
from starloom.operators.quality import clean_rows, flag_issues, drop_flagged_rows
from starloom.operators.skew import HotKeys, detect_hot_keys
from starloom.sources.raw import raw_path, read_raw


@dataclass(frozen=True)
class Feed:
    """Cleaning rules for a feed.

    A row is an issue if any `required` column is null or any `faults` flag is true.
    A `deduplicated` feed keeps only the last row per id; other feeds keep every input row.
    """

    raw_table: str
    typed: Callable[[DataFrame], DataFrame]
    required: Sequence[str]
    faults: Sequence[str] = ()
    deduplicated: bool = False

    def checked(self, raw_df: DataFrame) -> DataFrame:
        """Return all typed rows with an `is_issue` flag."""
        return flag_issues(self.typed(raw_df), self.required, self.faults)

    def clean(self, raw_df: DataFrame) -> DataFrame:
        """Return the typed rows that pass validation."""
        if self.deduplicated:
            # A plain filter lets a join reuse the partitioning by id; `clean_rows` hides it.
            return drop_flagged_rows(self.checked(raw_df))
        return clean_rows(self.typed(raw_df), self.required, self.faults)


FEEDS = {
    "products": Feed(
        "raw_products",
        members.type_products,
        required=["product_id", "product_name", "product_type", "price"],
    ),
    "users": Feed(
        "raw_user_files",
        members.merge_user_files,
        required=["user_id", "name", "creation_date"],
        faults=["name_mismatch"],
    ),
    "orders": Feed(
        "raw_orders",
        transactions.type_orders,
        required=["order_id", "user_id", "transaction_date", "estimated_arrival_days"],
    ),
    "line_products": Feed(
        "raw_line_products",
        transactions.type_line_products,
        required=["order_id", "product_id", "product_name"],
    ),
    "line_prices": Feed(
        "raw_line_prices",
        transactions.type_line_prices,
        required=["order_id", "unit_price", "quantity"],
    ),
    "order_delays": Feed(
        "raw_order_delays",
        transactions.type_order_delays,
        required=["order_id", "delay_in_days"],
    ),
    "order_campaigns": Feed(
        "raw_order_campaigns",
        campaigns.type_order_campaigns,
        required=["order_id", "transaction_date", "availed"],
    ),
    "campaigns": Feed(
        "raw_campaign_lines",
        campaigns.parse_campaigns,
        required=["campaign_id", "campaign_name"],
        deduplicated=True,
    ),
    "order_merchants": Feed(
        "raw_order_merchants",
        transactions.latest_assignments,
        required=["order_id", "merchant_id", "staff_id"],
        deduplicated=True,
    ),
    "merchants": Feed(
        "raw_merchants",
        members.type_merchants,
        required=["merchant_id", "name", "creation_date"],
    ),
    "staff": Feed(
        "raw_staff",
        members.type_staff,
        required=["staff_id", "name", "job_level", "creation_date"],
    ),
}


class CleanFeeds(ABC):
    """Base class for warehouse inputs: raw feeds cleaned on the fly, or stored clean rows."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._hot: dict[str, dict[str, HotKeys]] = {}

    @abstractmethod
    def clean(self, feed: str) -> DataFrame:
        """Return a feed's clean rows."""

    def values(self, feed: str, columns: Sequence[str]) -> DataFrame:
        """Select `columns` from a feed's clean rows; may include issue rows if that is cheaper."""
        return self.clean(feed).select(*columns)

    def hot(self, feed: str, key: str = "order_id") -> HotKeys:
        """Return a feed's hot keys: values of `key` with too many clean rows for a single task."""
        return self._hot.setdefault(feed, {}).setdefault(key, self._find_hot(feed, key))

    def _forget_hot(self, feed: str) -> None:
        self._hot.pop(feed, None)

    def _find_hot(self, feed: str, key: str) -> HotKeys:
        return detect_hot_keys(self.clean(feed), key)


class RawFeeds(CleanFeeds):
    """The feeds in one input folder, cleaned on demand. `overrides` replaces raw tables by feed."""

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        overrides: Mapping[str, DataFrame] | None = None,
    ):
        super().__init__(spark)
        self.input_dir = str(input_dir)
        self._replaced = dict(overrides or {})
        self._raw = dict(self._replaced)
        self._clean: dict[str, DataFrame] = {}

    def raw(self, feed: str) -> DataFrame:
        """Return a feed's raw rows."""
        if feed not in self._raw:
            self._raw[feed] = read_raw(
                self.spark, self.input_dir, FEEDS[feed].raw_table
            )
        return self._raw[feed]

    def path(self, feed: str) -> str | None:
        """Return the path of a feed's raw table, or None if it is overridden."""
        return (
            None
            if feed in self._replaced
            else raw_path(self.input_dir, FEEDS[feed].raw_table)
        )

    def empty_if_absent(self, *feeds: str) -> RawFeeds:
        """Return a copy that reads the given feeds as empty if missing, instead of raising."""
        read_optional = partial(read_raw, self.spark, self.input_dir, optional=True)
        unread_feeds = [feed for feed in feeds if feed not in self._raw]
        return self._with(
            {feed: read_optional(FEEDS[feed].raw_table) for feed in unread_feeds}
        )

    def replace(self, feed: str, raw_df: DataFrame) -> RawFeeds:
        """Return a copy with one feed's raw rows replaced by `raw_df`."""
        return self._with({feed: raw_df})

    def where(self, feed: str, condition: Column) -> RawFeeds:
        """Return a copy with one feed's raw rows filtered by `condition`."""
        return self.replace(feed, self.raw(feed).where(condition))

    def checked(self, feed: str) -> DataFrame:
        """Return all of a feed's typed rows with an `is_issue` flag."""
        return FEEDS[feed].checked(self.raw(feed))

    def clean(self, feed: str) -> DataFrame:
        if feed not in self._clean:
            self._clean[feed] = FEEDS[feed].clean(self.raw(feed))
        return self._clean[feed]

    def values(self, feed: str, columns: Sequence[str]) -> DataFrame:
        return self.checked(feed).select(*columns)

    def _with(self, overrides: Mapping[str, DataFrame]) -> RawFeeds:
        feeds = RawFeeds(self.spark, self.input_dir, {**self._replaced, **overrides})
        feeds._raw = {**self._raw, **overrides}
        return feeds

    def _find_hot(self, feed: str, key: str) -> HotKeys:
        # Sampling breaks row alignment across the user files, so the sample can't be cleaned.
        prepare = members.main_user_rows if feed == "users" else FEEDS[feed].clean
        return detect_hot_keys(self.raw(feed), key, prepare)
