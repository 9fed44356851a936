"""Point-in-time lookups, snapshots and change logs built from dimension version histories."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    expr,
    greatest,
    inline,
    last_day,
    least,
    lit,
    max_by,
    struct,
    trunc,
)

from starloom.cleaning.feeds import RawFeeds
from starloom.operators.ordering import add_group_row_number
from starloom.operators.skew import NO_HOT_KEYS
from starloom.operators.versions import (
    VERSION_ORDER,
    join_version_as_of,
    classify_version_match,
)
from starloom.plans.dimensions import UNKNOWN, build_member_history
from starloom.plans.lines import get_assigned_orders
from starloom.reports.sales import REPORTING_END, REPORTING_START
from starloom.sources.raw import FILE_ORDER

TRACKED_STAFF_ATTRIBUTES = [
    "name",
    "job_level",
    "street",
    "state",
    "city",
    "contact_number",
]


def merchant_version_lookup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each clean order row to its merchant's version as of the transaction date."""
    feeds = RawFeeds(spark, input_dir)
    merchant_columns = {
        "merchant_row_no": "row_no",
        "merchant_name": "name",
        "merchant_state": "state",
    }
    enriched_orders = join_version_as_of(
        get_assigned_orders(feeds),
        build_member_history(feeds, "merchant"),
        "merchant_id",
        col("transaction_date"),
        {**merchant_columns, "version_from": "effective_from"},
        feeds.hot("order_merchants", "merchant_id"),
    )
    return enriched_orders.select(
        *FILE_ORDER,
        "order_id",
        "transaction_date",
        "merchant_id",
        classify_version_match("transaction_date", "version_from", "unknown").alias(
            "match_kind"
        ),
        *merchant_columns,
    )


def user_month_end_snapshots(
    spark: SparkSession,
    input_dir: str,
    first: date = REPORTING_START,
    last: date = REPORTING_END,
) -> DataFrame:
    """Count total users, new users and users who switched type, per month end and user type.

    To avoid one row per user per month, versions are converted to month intervals and aggregated
    by interval. Only the aggregated counts are exploded into months.
    """
    user_type = coalesce("user_type", lit(UNKNOWN))
    monthly_versions = (
        RawFeeds(spark, input_dir)
        .clean("users")
        .groupBy("user_id", trunc("creation_date", "month").alias("since"))
        .agg(max_by(user_type, struct(*VERSION_ORDER)).alias("label"))
    )
    # Each user now has at most one row per calendar month, so there are no hot keys.
    intervals = add_group_row_number(
        monthly_versions,
        ["user_id"],
        ["since"],
        "place",
        previous=["label"],
        following=["since"],
        hot=NO_HOT_KEYS,
    )
    first_month, last_month = (lit(day.replace(day=1)) for day in (first, last))
    return (
        intervals.groupBy(
            col("label").alias("user_type"),
            "since",
            greatest("since", first_month).alias("start"),
            least(add_months("next_since", -1), last_month).alias("end"),
        )
        .agg(
            count("*").alias("users"),
            expr("count_if(place = 1) AS new"),
            expr("count_if(label != previous_label) AS switched"),
        )
        .where("start <= end")
        .withColumn("month", expr("explode(sequence(start, end, INTERVAL 1 MONTH))"))
        .groupBy(last_day("month").alias("snapshot_date"), "user_type")
        .agg(
            F.sum("users").alias("user_count"),
            expr("sum(if(month = since, new, 0)) AS new_users"),
            expr("sum(if(month = since, switched, 0)) AS switched_users"),
        )
    )


def staff_change_log(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per changed attribute in each staff version, with its old and new values."""
    feeds = RawFeeds(spark, input_dir)
    versions = add_group_row_number(
        feeds.clean("staff"),
        ["staff_id"],
        VERSION_ORDER,
        "version_no",
        previous=TRACKED_STAFF_ATTRIBUTES,
        hot=feeds.hot("staff", "staff_id"),
    )
    changes = [
        expr(
            f"struct('{name}' AS attribute_name, previous_{name} old_value, {name} new_value)"
        )
        for name in TRACKED_STAFF_ATTRIBUTES
    ]
    return (
        versions.where("version_no > 1")
        .select("row_no", "staff_id", "creation_date", inline(array(*changes)))
        .where("NOT old_value <=> new_value")
        .selectExpr(
            "row_no",
            "attribute_name",
            "staff_id",
            "creation_date AS changed_at",
            "old_value",
            "new_value",
        )
    )
