"""Feed-level audits: data quality metrics, rejection reasons and raw column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
)

from starloom.cleaning.feeds import FEEDS, RawFeeds
from starloom.functions.text import trimmed_or_null
from starloom.operators.matching import summarise_each, union_all, union_with_label
from starloom.operators.quality import normalize_text
from starloom.sources.raw import FILE_ORDER

MULTI_FILE_FEEDS = ["orders", "line_products", "line_prices", "order_merchants"]
TRANSACTION_FEEDS = [*MULTI_FILE_FEEDS, "order_delays", "order_campaigns"]
KEY_COLUMNS = {
    "line_products": ["product_id"],
    "orders": ["user_id"],
    "order_merchants": ["merchant_id", "staff_id"],
}

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14
# A frequent-items sketch of this size has a count error below 0.05% of the total row count.
_MAX_TRACKED_KEYS = 10_000


def feed_quality_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the input, clean, issue and dropped rows of each feed."""
    feeds = RawFeeds(spark, input_dir)
    flags_by_feed = {}
    for feed, rules in FEEDS.items():
        issue_flags_df = feeds.checked(feed).select("is_issue")
        if rules.deduplicated:
            flags_by_feed[feed] = union_all(
                [issue_flags_df, feeds.raw(feed).selectExpr("true AS is_input")]
            )
        else:
            flags_by_feed[feed] = issue_flags_df.selectExpr("*", "true AS is_input")
    counts_df = summarise_each(
        "feed",
        flags_by_feed,
        expr("count_if(is_input) AS input_rows"),
        expr("count_if(NOT is_issue) AS clean_rows"),
        expr("count_if(is_issue) AS issue_rows"),
    )
    return counts_df.drop("row_count").selectExpr(
        "*",
        "input_rows - clean_rows - issue_rows AS dropped_rows",
        "try_divide(issue_rows, input_rows) AS issue_share",
    )


def issue_reason_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count nulls per file and required column, and rows where no other required column is null."""
    feeds = RawFeeds(spark, input_dir)
    null_counts = {
        f: count_required_nulls(feeds.checked(f), FEEDS[f].required)
        for f in MULTI_FILE_FEEDS
    }
    return union_with_label("feed", null_counts)


def count_required_nulls(df: DataFrame, required_cols: list[str]) -> DataFrame:
    """Count nulls per file and required column in a single pass, omitting zero counts."""
    null_count_expr = " + ".join(f"int({column} IS NULL)" for column in required_cols)
    reason_structs = [
        struct(
            lit(column).alias("column_name"),
            expr(f"count_if({column} IS NULL) AS null_rows"),
            expr(f"count_if({column} IS NULL AND gaps = 1) AS sole_reason_rows"),
        )
        for column in required_cols
    ]
    return (
        df.withColumn("gaps", expr(null_count_expr))
        .groupBy("source_file")
        .agg(array(*reason_structs).alias("reasons"), count("*").alias("file_rows"))
        .select("source_file", inline("reasons"), "file_rows")
        .where("null_rows > 0")
    )


def approx_feed_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile every text column of the large raw feeds, with approximate distinct counts."""
    feeds = RawFeeds(spark, input_dir)
    profiles = {
        FEEDS[feed].raw_table: profile_text_columns(feeds.raw(feed).drop(*FILE_ORDER))
        for feed in TRANSACTION_FEEDS
    }
    return union_with_label("table_name", profiles)


def profile_text_columns(raw_df: DataFrame) -> DataFrame:
    """Compute one profile row per column in a single pass, shuffling only small sketches."""
    trimmed_cols = {column: f"{column}_value" for column in raw_df.columns}
    trimmed_df = raw_df.withColumns(
        {
            trimmed_col: trimmed_or_null(column)
            for column, trimmed_col in trimmed_cols.items()
        }
    )
    profiles = [
        struct(
            lit(column).alias("column_name"),
            expr("count(*) AS row_count"),
            expr(f"count_if({trimmed_col} IS NULL) AS missing_rows"),
            expr(f"count_if({trimmed_col} != {column}) AS padded_rows"),
            expr(f"max(length(nvl2({trimmed_col}, {column}, NULL))) AS max_length"),
            hll_sketch_estimate(hll_sketch_agg(trimmed_col, _SKETCH_BITS)).alias(
                "approx_distinct"
            ),
        )
        for column, trimmed_col in trimmed_cols.items()
    ]
    return trimmed_df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def approx_hot_keys(
    spark: SparkSession, input_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find product, user, merchant and staff ids with at least `min_share` of a feed's rows."""
    feeds = RawFeeds(spark, input_dir)
    return union_all(
        find_frequent_values(
            normalize_text(feeds.raw(feed), columns), columns, min_share
        )
        for feed, columns in KEY_COLUMNS.items()
    )


def find_frequent_values(
    df: DataFrame, columns: list[str], min_share: float
) -> DataFrame:
    """Find each column's frequent values, using a sketch to avoid shuffling by value.

    The threshold is 25% below `min_share`. This margin exceeds the sketch's error, so no value that
    reaches `min_share` is missed.
    """
    threshold = 0.75 * min_share
    summaries = [
        struct(
            lit(column).alias("key_column"),
            expr(
                f"approx_top_k({column}, {int(1 / threshold) + 2}, {_MAX_TRACKED_KEYS}) AS top"
            ),
            count(column).alias("total_rows"),
        )
        for column in columns
    ]
    return (
        df.agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
        .selectExpr(
            "key_column", "inline(top) AS (key_value, approx_rows)", "total_rows"
        )
        .where(f"key_value IS NOT NULL AND approx_rows >= {threshold} * total_rows")
    )
