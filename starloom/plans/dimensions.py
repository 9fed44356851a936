"""Build the six dimension tables.

Key 0 is reserved for the unknown member, which facts reference when an id is null or unmatched.
Late-arriving users and products, which appear in sales before their own feeds, get inferred
members instead so that their sales can still be distinguished.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    dayofmonth,
    format_string,
    lit,
    month,
    quarter,
    weekday,
    year,
)

from starloom.cleaning.feeds import CleanFeeds
from starloom.functions.dates import date_key
from starloom.operators.matching import get_latest_per_key, union_all
from starloom.operators.ordering import add_global_row_number, add_surrogate_keys
from starloom.operators.versions import build_scd2_history

UNKNOWN = "UNKNOWN"
NO_CAMPAIGN = "N/A"

CALENDAR_START = date(1970, 1, 1)
CALENDAR_END = date(2030, 12, 31)

# Maps each SCD2 entity to the feed that supplies its versions.
VERSIONED_FEEDS = {"user": "users", "merchant": "merchants", "staff": "staff"}


def build_date_dimension(
    spark: SparkSession,
    start_date: date = CALENDAR_START,
    end_date: date = CALENDAR_END,
) -> DataFrame:
    """Build the date dimension with one row per day from `start_date` to `end_date`, inclusive."""
    days_df = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return days_df.select(
        date_add(lit(start_date), col("id").cast("int")).alias("full_date")
    ).select(
        date_key("full_date").alias("date_key"),
        "full_date",
        dayofmonth("full_date").alias("day"),
        date_format("full_date", "EEEE").alias("day_name"),
        month("full_date").alias("month"),
        date_format("full_date", "MMMM").alias("month_name"),
        quarter("full_date").alias("quarter"),
        format_string("Q%d", quarter("full_date")).alias("quarter_name"),
        year("full_date").alias("year"),
        (weekday("full_date") >= 5).alias("is_weekend"),
    )


def build_campaign_dimension(campaigns_df: DataFrame) -> DataFrame:
    """Build the unversioned campaign dimension, with unknown (0) and "no campaign" (-1) members."""
    reserved_df = campaigns_df.sparkSession.sql(
        f"""VALUES (0L, '{UNKNOWN}', 'Unknown Campaign', 'Campaign not yet defined', NULL),
                   (-1L, '{NO_CAMPAIGN}', 'Not Applicable', 'No campaign applied', 0)
            AS t(campaign_key, campaign_id, campaign_name, campaign_description, discount_pct)"""
    )
    regular_df = campaigns_df.where(
        ~col("campaign_id").isin(UNKNOWN, NO_CAMPAIGN)
    ).drop("row_no")
    return reserved_df.unionByName(
        add_surrogate_keys(regular_df, ["campaign_id"], "campaign_key")
    )


def deduplicate_products(products_df: DataFrame) -> DataFrame:
    """Deduplicate products by id and name, keeping the latest row."""
    return get_latest_per_key(products_df, ["product_id", "product_name"], ["row_no"])


def infer_late_arriving_products(
    sales_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Return an inferred member for each sold (id, name) pair whose id is not in `products_df`."""
    return (
        sales_df.select("product_id", "product_name")
        .distinct()
        .join(products_df.select("product_id").distinct(), "product_id", "left_anti")
        .selectExpr(
            "*", f"'{UNKNOWN}' AS product_type", "0.00 AS price", "true AS is_late"
        )
    )


def build_product_dimension(products_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Build the product dimension, keyed in insertion order: catalog products, then inferred ones."""
    catalog_df = deduplicate_products(products_df).withColumn("is_late", lit(False))
    members_df = union_all(
        [catalog_df, infer_late_arriving_products(sales_df, products_df)]
    )
    return add_global_row_number(
        members_df, ["is_late", "row_no", "product_id", "product_name"], "product_key"
    )


def build_member_history(feeds: CleanFeeds, entity: str) -> DataFrame:
    """Build the SCD2 history of users, merchants or staff from the cleaned feed."""
    feed = VERSIONED_FEEDS[entity]
    id_col = f"{entity}_id"
    return build_scd2_history(feeds.clean(feed), id_col, feeds.hot(feed, id_col))


def build_unknown_member(spark: SparkSession, entity: str) -> DataFrame:
    """Build the reserved unknown member row for an SCD2 dimension."""
    return spark.sql(
        f"""SELECT 0L AS {entity}_key, '{UNKNOWN}' AS {entity}_id, 0 AS version_no,
                   'unknown' AS member_kind, DATE '1900-01-01' AS effective_from,
                   DATE '9999-12-31' AS effective_to, false AS is_current"""
    )


def add_user_attributes(users_df: DataFrame) -> DataFrame:
    """Add the user dimension's derived columns to cleaned user versions."""
    return users_df.withColumns(
        {
            "member_kind": lit("real"),
            "birth_date_key": date_key("birthdate"),
            "creation_date_key": date_key("creation_date"),
        }
    )


def infer_late_arriving_users(orders_df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Return an inferred member, valid for all dates, for each ordering user not in `users_df`."""
    return (
        orders_df.select("user_id")
        .distinct()
        .join(users_df.select("user_id").distinct(), "user_id", "left_anti")
        .selectExpr(
            "user_id",
            "1 AS version_no",
            "'late' AS member_kind",
            "DATE '1960-01-01' AS effective_from",
            "true AS is_current",
        )
    )


def build_user_dimension(history_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Build the user dimension from all user versions, inferred members and the unknown member."""
    return _add_keys_and_unknown_member(
        union_all(
            [
                add_user_attributes(history_df),
                infer_late_arriving_users(orders_df, history_df),
            ]
        ),
        "user",
    )


def build_scd2_dimension(history_df: DataFrame, entity: str) -> DataFrame:
    """Build the merchant or staff dimension from all versions and the unknown member."""
    return _add_keys_and_unknown_member(history_df, entity).drop("member_kind")


def _add_keys_and_unknown_member(members_df: DataFrame, entity: str) -> DataFrame:
    keyed_df = add_surrogate_keys(
        members_df, [f"{entity}_id", "version_no"], f"{entity}_key"
    )
    return union_all([keyed_df, build_unknown_member(members_df.sparkSession, entity)])
