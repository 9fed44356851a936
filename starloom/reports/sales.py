"""Sales reports by period and product. `folder` contains a persisted warehouse or raw feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    format_string,
    lit,
    map_from_entries,
    percentile_approx,
    row_number,
    sequence,
    struct,
    year,
    zeroifnull,
)

from starloom.functions.dates import key_to_date, key_to_month, key_to_year
from starloom.functions.money import TOTAL_TYPE, net_total, safe_divide, total
from starloom.operators.matching import union_all
from starloom.operators.rollups import compute_subtotals
from starloom.plans.dimensions import build_date_dimension
from starloom.plans.facts import aggregate_campaign_metrics
from starloom.plans.star import open_star_schema
from starloom.sources.files import checkpoint, resolve_output_folder
from starloom.sources.tables import (
    MONTH_COLUMN,
    rebalance_by_month,
    write_partitioned_by_month,
)

REPORTING_START = date(2021, 1, 1)
REPORTING_END = date(2023, 12, 31)

# This accuracy limits the rank error of the quantile sketches to 0.1%.
_QUANTILE_ACCURACY = 1000


def sales_star_extract(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Export order lines with their dimension attributes as of the sale, partitioned by month."""
    lines = open_star_schema(spark, folder).lines(
        "product_name",
        "product_type",
        "user_type",
        "user_state",
        "merchant_name",
        "staff_job_level",
    )
    extract = _join_date_dimension(lines, "left").selectExpr(
        "order_id",
        "line_number",
        "date_key",
        "day_name",
        "quarter_name",
        "is_weekend",
        "product_name",
        "product_type",
        "user_type",
        "user_state",
        "merchant_name",
        "staff_job_level AS staff_level",
        "quantity",
        "line_amount",
    )
    path = f"{resolve_output_folder(spark, output_dir)}/exports/sales"
    return write_partitioned_by_month(rebalance_by_month(extract), path).rows.drop(
        MONTH_COLUMN
    )


def executive_monthly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly orders, buyers, revenue and discounts, with MoM and YoY net revenue growth."""
    monthly_totals = checkpoint(
        open_star_schema(spark, folder)
        .orders()
        .groupBy(key_to_month().alias("month_key"))
        .agg(
            count_distinct("order_id").alias("order_count"),
            count_distinct("user_id").alias("buyer_count"),
            total("order_amount").alias("gross_amount"),
            total("discount_amount").alias("discount_amount"),
            net_total().alias("net_amount"),
        )
    )
    report = monthly_totals.withColumn(
        "mean_order_value", safe_divide("net_amount", "order_count")
    )
    shifted_month_keys = {
        "month_growth": "if(month_key % 100 = 12, month_key + 100 - 11, month_key + 1)",
        "year_growth": "month_key + 100",
    }
    for growth_column, shifted_key in shifted_month_keys.items():
        prior_period = monthly_totals.selectExpr(
            f"{shifted_key} AS month_key", "net_amount AS base"
        )
        report = (
            report.join(broadcast(prior_period), "month_key", "left")
            .withColumn(growth_column, safe_divide("net_amount", "base") - 1)
            .drop("base")
        )
    return report


def revenue_calendar_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up lines, orders, units and revenue by month, quarter and year, with a grand total."""
    lines = _join_date_dimension(
        open_star_schema(spark, folder).lines(), "inner"
    ).selectExpr(
        "order_id",
        "struct(year, quarter, month) AS month",
        "1 AS line_count",
        "quantity AS units",
        "line_amount AS revenue",
        "if(is_weekend, line_amount, 0) AS weekend_revenue",
    )
    sum_columns = ["line_count", "units", "revenue", "weekend_revenue"]
    subtotals = compute_subtotals(
        lines, col("month"), _period_groups, {"order_count": "order_id"}, sum_columns
    )
    # Emit the grand total row even if there are no sales.
    total_placeholder = spark.sql(
        "SELECT 'total' AS period_level, 'all' AS period_label"
    )
    return (
        union_all([subtotals, total_placeholder])
        .groupBy("period_level", "period_label")
        .agg(
            *(
                zeroifnull(F.sum(c)).alias(c)
                for c in ("line_count", "order_count", "units")
            ),
            *(total(column).alias(column) for column in ("revenue", "weekend_revenue")),
        )
    )


def daily_revenue_trend(
    spark: SparkSession,
    folder: str,
    first: date = REPORTING_START,
    last: date = REPORTING_END,
) -> DataFrame:
    """Compute zero-filled daily revenue per product type, with rolling and year-to-date sums."""
    sales = (
        open_star_schema(spark, folder)
        .lines("product_type")
        .where(f"date_key BETWEEN {first:%Y%m%d} AND {last:%Y%m%d}")
        .groupBy("product_type", "date_key")
        .agg(total("line_amount").alias("revenue"))
    )
    # Each product type now has at most one entry per day in the date range.
    daily_revenue = (
        sales.groupBy("product_type")
        .agg(
            map_from_entries(collect_list(struct(key_to_date(), "revenue"))).alias(
                "by_day"
            )
        )
        .withColumn("sales_date", explode(sequence(lit(first), lit(last))))
        .selectExpr(
            "product_type", "sales_date", "zeroifnull(by_day[sales_date]) AS revenue"
        )
    )
    rolling_window = Window.partitionBy("product_type").orderBy("sales_date")
    ytd_window = Window.partitionBy("product_type", year("sales_date")).orderBy(
        "sales_date"
    )
    return daily_revenue.withColumns(
        {
            "revenue_7d": F.sum("revenue").over(rolling_window.rowsBetween(-6, 0)),
            "revenue_28d": F.sum("revenue").over(rolling_window.rowsBetween(-27, 0)),
            "revenue_ytd": F.sum("revenue").over(ytd_window),
        }
    )


def top_products_by_type(
    spark: SparkSession, folder: str, places: int = 5
) -> DataFrame:
    """Return the top products by revenue per type and year, with their share of type revenue."""
    group_keys = ["sales_year", "product_type"]
    products = checkpoint(
        open_star_schema(spark, folder)
        .lines("product_type")
        .groupBy(key_to_year().alias("sales_year"), "product_type", "product_id")
        .agg(total("line_amount").alias("revenue"), F.sum("quantity").alias("units"))
    )
    # Spark pushes the row_number limit below the shuffle, so no single task sorts an entire type.
    rank_window = Window.partitionBy(*group_keys).orderBy(desc("revenue"), "product_id")
    top_products = products.withColumn("place", row_number().over(rank_window)).where(
        f"place <= {places}"
    )
    return top_products.join(
        products.groupBy(*group_keys).agg(total("revenue").alias("of_type")), group_keys
    ).select(
        *group_keys,
        "place",
        "product_id",
        "revenue",
        "units",
        safe_divide("revenue", "of_type").alias("type_share"),
    )


def campaign_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute reach, uptake, revenue and discount cost per campaign, including unused campaigns."""
    star = open_star_schema(spark, folder)
    metrics = aggregate_campaign_metrics(star.orders(), "campaign_id")
    amount_columns = ["gross_amount", "availed_amount", "discount_amount"]
    return (
        star.campaigns()
        .join(metrics, "campaign_id", "left")
        .selectExpr(
            "campaign_id",
            "campaign_name",
            "discount_pct",
            "zeroifnull(offered_orders) AS order_count",
            "zeroifnull(availed_orders) AS availed_orders",
            "availed_orders / offered_orders AS uptake",
            *(
                f"CAST(zeroifnull({column}) AS {TOTAL_TYPE}) AS {column}"
                for column in amount_columns
            ),
        )
    )


def approx_order_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly p50, p90 and p99 order values using mergeable quantile sketches."""
    amount = col("order_amount").cast("double")
    quantiles = percentile_approx(amount, [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        open_star_schema(spark, folder)
        .orders()
        .groupBy(key_to_month().alias("month_key"))
        .agg(count("order_amount").alias("value_count"), quantiles.alias("q"))
        .where("value_count > 0")
        .selectExpr(
            "month_key", "value_count", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )


def _join_date_dimension(lines: DataFrame, how: str) -> DataFrame:
    return lines.join(
        broadcast(build_date_dimension(lines.sparkSession)), "date_key", how
    )


def _period_groups(month: Column) -> Column:
    labels = {
        "month": format_string("%d-%02d", month["year"], month["month"]),
        "quarter": format_string("%d-Q%d", month["year"], month["quarter"]),
        "year": month["year"].cast("string"),
        "total": lit("all"),
    }
    return array(
        *(
            struct(lit(level).alias("period_level"), label.alias("period_label"))
            for level, label in labels.items()
        )
    )
