"""The cleaning jobs.

Each job casts one feed to its target types, writes its clean and issue rows to separate folders
under `<output_dir>/cleaned/<feed>`, logs both counts and stores them alongside the data, and
returns all rows with an `is_issue` flag.
"""

from __future__ import annotations

import json
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starloom.cleaning.campaigns import (
    parse_campaigns_legacy,
    cast_order_campaigns_legacy,
)
from starloom.cleaning.feeds import FEEDS, RawFeeds
from starloom.concurrency import run_concurrently
from starloom.operators.matching import summarise_each
from starloom.operators.quality import flag_issues
from starloom.sources.files import write_text_atomically, resolve_output_folder
from starloom.sources.raw import read_raw
from starloom.sources.tables import WriteResult, write_partitioned_by_issue

log = logging.getLogger(__name__)

COUNTS_FILE = "_counts.json"


def cleaned_path(output_dir: str, feed: str) -> str:
    """Return the output path for a feed's clean and issue rows."""
    return f"{output_dir}/cleaned/{feed}"


def write_cleaned(
    flagged_df: DataFrame,
    feed: str,
    output_dir: str | None,
    file_format: str = "parquet",
) -> WriteResult:
    """Overwrite a feed's clean and issue rows, then store and log both row counts."""
    spark = flagged_df.sparkSession
    path = cleaned_path(resolve_output_folder(spark, output_dir), feed)
    result = write_partitioned_by_issue(flagged_df, path, file_format)
    counts = {"clean_rows": result.clean_count, "issue_rows": result.issue_count}
    write_text_atomically(spark, f"{path}/{COUNTS_FILE}", json.dumps(counts))
    log.info("%s: %d clean rows, %d issue rows", feed, *counts.values())
    return result


def clean_feed(
    spark: SparkSession,
    feed: str,
    input_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> WriteResult:
    """Clean the named feed and write it as Parquet or CSV."""
    return write_cleaned(
        RawFeeds(spark, input_dir).checked(feed), feed, output_dir, file_format
    )


def clean_products(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Correct product types and parse list prices; id, name, type and price are required."""
    return clean_feed(spark, "products", input_dir, output_dir).rows


def clean_users(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the three customer files on row number and flag name mismatches as issues."""
    return clean_feed(spark, "users", input_dir, output_dir).rows


def clean_orders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse order headers; id, user, date and estimated arrival are required."""
    return clean_feed(spark, "orders", input_dir, output_dir).rows


def clean_line_products(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Trim line item product fields; order id, product id and name are required."""
    return clean_feed(spark, "line_products", input_dir, output_dir).rows


def clean_line_prices(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse line item prices; order id, price and quantity are required."""
    return clean_feed(spark, "line_prices", input_dir, output_dir).rows


def clean_order_delays(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse delivery delays; order id and delay in days are required."""
    return clean_feed(spark, "order_delays", input_dir, output_dir).rows


def clean_order_campaigns(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse campaign offers; order id, date and flag are required, campaign is optional."""
    return clean_feed(spark, "order_campaigns", input_dir, output_dir).rows


def clean_campaigns(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse campaigns and keep the latest record for each; id and name are required."""
    return clean_feed(spark, "campaigns", input_dir, output_dir).rows


def clean_order_merchants(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep each order's latest assignment; merchant and staff ids are required."""
    return clean_feed(spark, "order_merchants", input_dir, output_dir).rows


def clean_merchants(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize merchant versions; id, name and creation date are required."""
    return clean_feed(spark, "merchants", input_dir, output_dir).rows


def clean_staff(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize staff versions; id, name, job level and creation date are required."""
    return clean_feed(spark, "staff", input_dir, output_dir).rows


def legacy_clean_campaigns(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the campaign file with the legacy rules, which flag any null as an issue."""
    campaigns = parse_campaigns_legacy(read_raw(spark, input_dir, "raw_campaign_lines"))
    return write_cleaned(flag_issues(campaigns), "legacy_campaigns", output_dir).rows


def legacy_clean_order_campaigns(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse campaign offers with the legacy rules, which flag any null as an issue."""
    offers = cast_order_campaigns_legacy(
        read_raw(spark, input_dir, "raw_order_campaigns")
    )
    return write_cleaned(flag_issues(offers), "legacy_order_campaigns", output_dir).rows


def export_cleaned_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each feed's clean and issue rows as CSV for the departments and return row counts."""
    export_dir = f"{resolve_output_folder(spark, output_dir)}/exports"
    exports = [
        partial(clean_feed, spark, feed, input_dir, export_dir, "csv") for feed in FEEDS
    ]
    flags = [
        result.rows.select("is_issue") for result in run_concurrently(spark, exports)
    ]
    counts = [
        "count_if(NOT is_issue) AS clean_rows",
        "count_if(is_issue) AS issue_rows",
    ]
    return summarise_each("feed", dict(zip(FEEDS, flags)), *map(expr, counts)).drop(
        "row_count"
    )
