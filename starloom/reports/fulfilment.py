"""Merchant, staff and delivery reports. `folder` contains a persisted warehouse or raw feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    year,
)

from starloom.cleaning.feeds import RawFeeds
from starloom.functions.dates import key_to_year
from starloom.functions.money import net_total, safe_divide, total
from starloom.operators.ordering import rank_descending
from starloom.operators.skew import salted_join
from starloom.plans.lines import get_assigned_orders
from starloom.plans.star import open_star_schema
from starloom.sources.files import resolve_output_folder
from starloom.sources.tables import materialize, write_table

# A theta sketch with 2^13 entries is exact up to that many buyers, with about 1% error above that.
_SKETCH_BITS = 13
ALL_YEARS = 0


def order_delay_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize delivery delay frequency and duration by year and estimated arrival days.

    Exact percentiles are computed from a histogram of whole days to avoid sorting each group's rows.
    """
    group_keys = ["order_year", "estimated_arrival_days"]
    histogram = (
        open_star_schema(spark, folder)
        .orders()
        .groupBy(
            key_to_year().alias("order_year"), "estimated_arrival_days", "delay_in_days"
        )
        .agg(count("*").alias("rows"), count("delay_in_days").alias("reported"))
    )
    group_window = Window.partitionBy(*group_keys)
    cumulative = histogram.withColumns(
        {
            "up_to_here": F.sum("reported").over(group_window.orderBy("delay_in_days")),
            "in_group": F.sum("reported").over(group_window),
        }
    )
    total_delay_days = expr("sum(decimal(delay_in_days) * reported)")
    return cumulative.groupBy(*group_keys).agg(
        F.sum("rows").alias("fact_rows"),
        F.sum("reported").alias("reported_rows"),
        expr("sum(if(delay_in_days > 0, rows, 0)) AS delayed_rows"),
        safe_divide(total_delay_days, F.sum("reported")).alias("mean_delay"),
        _delay_percentile(50).alias("median_delay"),
        _delay_percentile(90).alias("p90_delay"),
    )


def merchant_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank merchants by net revenue across all their versions, with buyer counts and delay rates."""
    star = open_star_schema(spark, folder)
    current_names = (
        star.versions("merchant").where("is_current").select("merchant_id", "name")
    )
    merchants = materialize(
        star.orders("merchant_version")
        .where("merchant_version > 0")
        .groupBy("merchant_id")
        .agg(
            count_distinct("order_id").alias("order_count"),
            count_distinct("user_id").alias("buyer_count"),
            net_total().alias("net_amount"),
            expr(
                "try_divide(count_if(delay_in_days > 0), count(delay_in_days)) delayed_share"
            ),
        )
        .join(current_names, "merchant_id")
    )
    return rank_descending(
        merchants, "net_amount", "merchant_id", "revenue_rank"
    ).select(
        "merchant_id",
        col("name").alias("merchant_name"),
        "order_count",
        "buyer_count",
        "net_amount",
        "revenue_rank",
        safe_divide("net_amount", merchants.agg(total("net_amount")).scalar()).alias(
            "revenue_share"
        ),
        "delayed_share",
    )


def staff_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute metrics per staff member and job level, comparing order counts to the level mean."""
    staff_metrics = materialize(
        open_star_schema(spark, folder)
        .orders("staff_version", "staff_job_level", "merchant_version")
        .where("staff_version > 0")
        .groupBy("staff_id", col("staff_job_level").alias("job_level"))
        .agg(
            count_distinct("order_id").alias("order_count"),
            expr(
                "count(DISTINCT if(merchant_version > 0, merchant_id, NULL)) AS merchant_count"
            ),
            total("order_amount").alias("gross_amount"),
            avg("delay_in_days").alias("mean_delay"),
        )
    )
    level_means = staff_metrics.groupBy("job_level").agg(
        avg("order_count").alias("level_mean")
    )
    return salted_join(staff_metrics, level_means, "job_level").select(
        *staff_metrics.columns,
        safe_divide("order_count", "level_mean").alias("orders_vs_level"),
    )


def approx_distinct_buyers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each merchant's distinct buyers per year and across all years (year 0).

    The theta sketches written to `buyer_sketches` can be merged for any set of years or merchants
    without rescanning the orders. Unlike HyperLogLog, their estimates don't depend on row order.
    """
    sketches = (
        get_assigned_orders(RawFeeds(spark, input_dir), "inner")
        .groupBy("merchant_id", year("transaction_date").alias("order_year"))
        .agg(
            count("*").alias("order_rows"),
            theta_sketch_agg("user_id", _SKETCH_BITS).alias("buyers"),
        )
    )
    stored_sketches = write_table(
        sketches, f"{resolve_output_folder(spark, output_dir)}/buyer_sketches"
    ).rows
    buyer_estimate = theta_sketch_estimate(theta_union_agg("buyers", _SKETCH_BITS))
    return (
        stored_sketches.withColumn(
            "order_year", explode(array("order_year", lit(ALL_YEARS)))
        )
        .groupBy("merchant_id", "order_year")
        .agg(
            F.sum("order_rows").alias("order_rows"),
            buyer_estimate.alias("approx_buyers"),
        )
    )


def _delay_percentile(percentile: int) -> Column:
    return expr(
        f"min(if(100 * up_to_here >= {percentile} * in_group, delay_in_days, NULL))"
    )
