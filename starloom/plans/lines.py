"""Build order lines from the product and price feeds, whose only shared key is the order id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, when, zeroifnull

from starloom.cleaning.feeds import CleanFeeds, RawFeeds
from starloom.cleaning.jobs import write_cleaned
from starloom.functions.money import AMOUNT_TYPE, line_value, total_if
from starloom.operators.codes import build_ordinal_encoding
from starloom.operators.matching import join_by_position
from starloom.operators.ordering import add_group_row_number
from starloom.operators.quality import flag_issues, drop_flagged_rows
from starloom.operators.skew import (
    HotKeys,
    fits_broadcast,
    detect_hot_keys,
    salted_join,
)
from starloom.plans.schemas import LINE_SOURCE, LINE_SOURCE_COLUMNS
from starloom.sources.files import resolve_output_folder
from starloom.sources.raw import FILE_ORDER
from starloom.sources.tables import WriteResult, write_table

_PRODUCT = ["product_id", "product_name"]
_PRODUCT_CODE = "_product_code"


def detect_hot_line_orders(feeds: CleanFeeds) -> HotKeys:
    """Return the order ids with too many product or price rows for a single task."""
    return feeds.hot("line_products") | feeds.hot("line_prices")


def line_amount() -> Column:
    """Return the line amount, or null if it overflows `AMOUNT_TYPE`."""
    return line_value().try_cast(AMOUNT_TYPE)


def pair_order_lines(feeds: CleanFeeds) -> DataFrame:
    """Pair each order's products, sorted by id and name, with its prices in file order.

    This is the warehouse's definition of a line. Unmatched rows on either side are dropped. For
    large feeds with few distinct products, id and name are ordinal-encoded for the shuffle and sort.
    """
    products = feeds.clean("line_products")
    hot_keys = detect_hot_line_orders(feeds)
    encoding = None
    if not fits_broadcast(products):
        encoding = build_ordinal_encoding(
            feeds.values("line_products", _PRODUCT), _PRODUCT_CODE
        )
    if encoding is not None:
        products = products.join(encoding, _PRODUCT, "left").drop(*_PRODUCT)
    # Rows with the same id and name are interchangeable; `row_no` is only needed to split hot keys.
    hot_key_row_no = when(hot_keys.include("order_id"), col("row_no"))
    pairs = join_by_position(
        products.drop("source_file").withColumn("row_no", hot_key_row_no),
        feeds.clean("line_prices"),
        "order_id",
        order=[*(_PRODUCT if encoding is None else [_PRODUCT_CODE]), *FILE_ORDER],
        position="line_number",
        hot=hot_keys,
    )
    if encoding is not None:
        pairs = pairs.join(encoding, _PRODUCT_CODE, "left")
    lines = pairs.where("has_left AND has_right")
    lines = lines.select("order_id", "line_number", *_PRODUCT, "unit_price", "quantity")
    return lines.withColumn("line_amount", line_amount())


def count_product_rows(products: DataFrame) -> DataFrame:
    """Count the product rows per order as `product_rows`."""
    return products.groupBy("order_id").agg(count("*").alias("product_rows"))


def paired_prices(feeds: CleanFeeds) -> DataFrame:
    """Return the price rows of `pair_order_lines`, for callers that only aggregate amounts.

    Whether a price is matched depends only on the order's product count, so the product feed,
    which is the largest, is pre-aggregated to counts before the shuffle.
    """
    counts = count_product_rows(feeds.clean("line_products"))
    flagged = _flag_paired_prices(
        feeds.clean("line_prices"), counts, feeds.hot("line_prices")
    )
    return (
        flagged.where("is_paired")
        .drop("is_paired")
        .withColumn("line_amount", line_amount())
    )


def summarise_pairing(
    prices: DataFrame, product_counts: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return row counts and paired and unpaired amounts for each order in either input."""
    flagged = _flag_paired_prices(prices, product_counts, hot_keys).withColumn(
        "amount", line_value()
    )
    totals = flagged.groupBy("order_id").agg(
        count("*").alias("price_rows"),
        count_if("is_paired").alias("paired_rows"),
        total_if(col("is_paired"), "amount").alias("paired_amount"),
        total_if(~col("is_paired"), "amount").alias("lost_amount"),
    )
    orders = product_counts.join(totals, "order_id", "full")
    return orders.withColumns(
        {column: zeroifnull(column) for column in orders.columns[1:]}
    )


def get_order_headers(feeds: CleanFeeds) -> DataFrame:
    """Return `order_id` and the header columns that lines inherit: `user_id` and `date_key`."""
    return feeds.clean("orders").selectExpr("order_id", "user_id", "date_key")


def with_merchant_and_staff(
    df: DataFrame, feeds: CleanFeeds, hot_keys: HotKeys, how: str = "left"
) -> DataFrame:
    """Add the `merchant_id` and `staff_id` of each row's order."""
    assignments = feeds.clean("order_merchants").drop(*FILE_ORDER)
    return salted_join(df, assignments, "order_id", how, hot_keys)


def with_used_campaigns(
    df: DataFrame, feeds: CleanFeeds, hot_keys: HotKeys
) -> DataFrame:
    """Left join `campaign_id`, fanning out each row once per availed offer on its order."""
    availed = (
        feeds.clean("order_campaigns")
        .where("availed = 1")
        .selectExpr("order_id", "campaign_id")
    )
    availed_hot_keys = feeds.hot("order_campaigns") and detect_hot_keys(
        availed, "order_id"
    )
    return salted_join(df, availed, "order_id", "left", hot_keys, availed_hot_keys)


def get_assigned_orders(feeds: CleanFeeds, how: str = "left") -> DataFrame:
    """Return the clean orders joined with their `merchant_id` and `staff_id`."""
    return with_merchant_and_staff(
        feeds.clean("orders"), feeds, feeds.hot("orders"), how
    )


def build_line_source(feeds: CleanFeeds) -> DataFrame:
    """Build the source rows for the line fact, with an `is_issue` flag.

    A line is flagged if its order is unknown or its amount overflows. Flagged lines still get their
    merchant, staff and campaign for traceability. All joins are on `order_id`, so they reuse the
    shuffle from the pairing step.
    """
    line_hot_keys = detect_hot_line_orders(feeds)
    header_hot_keys = feeds.hot("orders")
    lines = pair_order_lines(feeds)
    lines = salted_join(
        lines,
        get_order_headers(feeds),
        "order_id",
        "left",
        line_hot_keys,
        header_hot_keys,
    )
    hot_keys = line_hot_keys | header_hot_keys
    lines = with_used_campaigns(
        with_merchant_and_staff(lines, feeds, hot_keys), feeds, hot_keys
    )
    return flag_issues(
        lines.selectExpr(*LINE_SOURCE_COLUMNS), ["user_id", "line_amount"]
    )


def build_clean_line_source(feeds: CleanFeeds) -> DataFrame:
    """Build only the unflagged rows of `build_line_source`.

    Every valid line has an order header, so merchant, staff and campaign are joined to the headers
    first. The lines, which are several times as numerous, then need one join instead of three.
    """
    hot_keys = feeds.hot("orders")
    headers = with_used_campaigns(
        with_merchant_and_staff(get_order_headers(feeds), feeds, hot_keys),
        feeds,
        hot_keys,
    )
    lines = pair_order_lines(feeds).where("line_amount IS NOT NULL")
    header_hot_keys = hot_keys | feeds.hot("order_campaigns")
    joined = salted_join(
        lines,
        headers,
        "order_id",
        "inner",
        detect_hot_line_orders(feeds),
        header_hot_keys,
    )
    return joined.selectExpr(*LINE_SOURCE_COLUMNS)


def get_sold_lines(feeds: CleanFeeds) -> DataFrame:
    """Return the lines of `build_clean_line_source` without order attributes or join fan-out."""
    order_ids = feeds.clean("orders").select("order_id").distinct()
    lines = pair_order_lines(feeds).where("line_amount IS NOT NULL")
    return salted_join(
        lines, order_ids, "order_id", hot_left=detect_hot_line_orders(feeds)
    )


def export_line_source(
    clean_df: DataFrame, output_dir: str, compression: str = "none"
) -> WriteResult:
    """Overwrite the CSV export of the clean line source."""
    return write_table(
        clean_df, f"{output_dir}/exports/{LINE_SOURCE}", "csv", compression=compression
    )


def lines_in_file_order(feeds: RawFeeds) -> DataFrame:
    """Pair products with prices in file order and assign each position a `status`.

    Flagged rows keep their position, so one bad row doesn't misalign the order's remaining prices.
    """
    products, prices = (
        feeds.checked(feed)
        .where("order_id IS NOT NULL")
        .withColumnRenamed("is_issue", flag)
        for feed, flag in [
            ("line_products", "bad_product"),
            ("line_prices", "bad_price"),
        ]
    )
    pairs = join_by_position(
        products,
        prices,
        "order_id",
        FILE_ORDER,
        "line_number",
        hot=detect_hot_line_orders(feeds),
    )
    status = (
        when(expr("NOT has_right"), "no_price")
        .when(expr("NOT has_left"), "no_product")
        .when(expr("bad_product OR bad_price"), "issue")
        .otherwise("paired")
    )
    return pairs.withColumn("status", status).drop(
        "has_left", "has_right", "bad_product", "bad_price"
    )


def build_line_item_source(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pair products with prices and enrich each line with its user, merchant, staff and campaign.

    This is the only job that treats a missing order campaigns feed as empty.
    """
    folder = resolve_output_folder(spark, output_dir)
    feeds = RawFeeds(spark, input_dir).empty_if_absent("order_campaigns")
    lines = write_cleaned(build_line_source(feeds), LINE_SOURCE, folder).rows
    export_line_source(drop_flagged_rows(lines), folder)
    return lines


def pair_lines_in_file_order(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pair products with prices in file order, keeping unmatched rows."""
    return lines_in_file_order(RawFeeds(spark, input_dir))


def _flag_paired_prices(
    prices: DataFrame, product_counts: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Set `is_paired` on price rows whose position is within their order's `product_rows`."""
    numbered = add_group_row_number(
        prices, ["order_id"], FILE_ORDER, "place", hot=hot_keys
    )
    return salted_join(
        numbered, product_counts, "order_id", "left", hot_keys
    ).selectExpr(
        "order_id",
        "unit_price",
        "quantity",
        "coalesce(place <= product_rows, false) AS is_paired",
    )
