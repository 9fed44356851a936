"""Cleaning rules for the order-level and line-level feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.functions.dates import date_key, parse_date
from starloom.functions.numbers import first_int, parse_decimal, parse_rounded_int
from starloom.operators.matching import get_latest_per_key
from starloom.operators.quality import normalize_text
from starloom.sources.raw import FILE_ORDER


def type_orders(raw: DataFrame) -> DataFrame:
    """Cast order headers to their target types, passing lineage columns through."""
    order_columns = ["order_id", "user_id", "transaction_date", "estimated_arrival"]
    lineage_columns = [column for column in raw.columns if column not in order_columns]
    return (
        normalize_text(raw, ["order_id", "user_id"])
        .withColumn("transaction_date", parse_date("transaction_date"))
        .select(
            *lineage_columns,
            "order_id",
            "user_id",
            "transaction_date",
            date_key("transaction_date").alias("date_key"),
            first_int("estimated_arrival").alias("estimated_arrival_days"),
        )
    )


def type_line_products(raw: DataFrame) -> DataFrame:
    """Trim the order id, product id and product name of each line item."""
    return normalize_text(raw, ["order_id", "product_id", "product_name"])


def type_line_prices(raw: DataFrame) -> DataFrame:
    """Parse each line item's price and free-text quantity, such as '4pcs'."""
    return normalize_text(raw, ["order_id"]).select(
        *FILE_ORDER,
        "order_id",
        parse_decimal("price", 12, 2).alias("unit_price"),
        first_int("quantity").alias("quantity"),
    )


def type_order_delays(raw: DataFrame) -> DataFrame:
    """Parse delivery delays, rounding to whole days."""
    return normalize_text(raw, ["order_id"]).withColumn(
        "delay_in_days", parse_rounded_int("delay_in_days")
    )


def cast_assignments(raw: DataFrame) -> DataFrame:
    """Trim the order, merchant and staff ids of each assignment."""
    return normalize_text(raw, ["order_id", "merchant_id", "staff_id"])


def latest_assignments(raw: DataFrame) -> DataFrame:
    """Keep each order's last assignment in file order, even if an earlier one was more complete."""
    return get_latest_per_key(cast_assignments(raw), ["order_id"], FILE_ORDER)
