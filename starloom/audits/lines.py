"""Order line audits: unpaired lines, unmatched products, price variance and revenue mismatches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from starloom.cleaning.feeds import RawFeeds
from starloom.functions.dates import key_to_month
from starloom.functions.money import TOTAL_TYPE, total
from starloom.operators.matching import get_latest_per_key, join_best_match, union_all
from starloom.operators.skew import salted_join
from starloom.plans.lines import (
    count_product_rows,
    lines_in_file_order,
    summarise_pairing,
)
from starloom.plans.star import open_star_schema


def line_pairing_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report orders whose product and price row counts differ, and the resulting lost sales."""
    feeds = RawFeeds(spark, input_dir)
    product_counts_df = count_product_rows(feeds.clean("line_products"))
    pairing_df = summarise_pairing(
        feeds.clean("line_prices"), product_counts_df, feeds.hot("line_prices")
    )
    return pairing_df.where("product_rows != price_rows").drop("paired_amount")


def product_match_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each sold product id and name against the catalog as exact, id-only or unlisted."""
    feeds = RawFeeds(spark, input_dir)
    products_df = feeds.clean("products")
    sold_df = (
        feeds.clean("line_products")
        .groupBy("product_id", "product_name")
        .agg(count("*").alias("line_rows"))
    )
    catalog_cols = {
        "list_row_no": "row_no",
        "list_name": "product_name",
        "product_type": "product_type",
    }
    hot_keys = feeds.hot("line_products", "product_id")
    matched_df = join_best_match(
        sold_df,
        products_df,
        "product_id",
        "product_name",
        "row_no",
        catalog_cols,
        hot_keys,
    )
    return matched_df.selectExpr(
        *sold_df.columns,
        """CASE WHEN list_name IS NULL THEN 'unlisted'
                WHEN list_name = product_name THEN 'exact'
                ELSE 'id_only' END AS match_kind""",
        *catalog_cols,
    )


def catalog_price_variance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how often and how far each product's sale price differs from its latest list price."""
    feeds = RawFeeds(spark, input_dir)
    products_df = feeds.clean("products").selectExpr(
        "row_no", "product_id", "price AS list_price"
    )
    list_prices_df = get_latest_per_key(products_df, ["product_id"], ["row_no"])
    lines_df = lines_in_file_order(feeds).where("status = 'paired'")
    hot_keys = feeds.hot("line_products", "product_id")
    return (
        salted_join(lines_df, list_prices_df, "product_id", hot_left=hot_keys)
        .groupBy("product_id", "list_price")
        .agg(
            count("*").alias("line_count"),
            expr("count_if(unit_price < list_price) AS lines_below"),
            expr("count_if(unit_price > list_price) AS lines_above"),
            F.min("unit_price").alias("min_price"),
            F.max("unit_price").alias("max_price"),
            total(expr("(unit_price - list_price) * quantity")).alias(
                "variance_amount"
            ),
        )
    )


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile monthly totals between the line and order facts, and count mismatched orders."""
    lines_df, orders_df = open_star_schema(spark, folder).facts()
    amounts_df = union_all(
        [
            lines_df.select("order_id", "date_key", "line_amount"),
            orders_df.select("order_id", "date_key", "order_amount"),
        ]
    )
    return (
        amounts_df.groupBy(key_to_month().alias("month_key"), "order_id")
        .agg(
            total("line_amount").alias("by_lines"),
            total("order_amount").alias("by_order"),
        )
        .groupBy("month_key")
        .agg(
            total("by_lines").alias("line_total"),
            total("by_order").alias("order_total"),
            (total("by_order") - total("by_lines"))
            .cast(TOTAL_TYPE)
            .alias("difference"),
            count("*").alias("order_count"),
            expr("count_if(by_lines != by_order) AS orders_off"),
        )
    )
