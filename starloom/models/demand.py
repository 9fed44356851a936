"""Forecast daily order counts per product type."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    exp,
    explode,
    expr,
    lit,
    sequence,
)

from starloom.cleaning.feeds import CleanFeeds, RawFeeds
from starloom.models.linear import feature_vector, linear_score
from starloom.operators.matching import get_latest_per_key, union_all
from starloom.operators.skew import salted_join
from starloom.plans.dimensions import build_date_dimension
from starloom.reports.sales import REPORTING_END, REPORTING_START
from starloom.sources.files import checkpoint

FORECAST_START = date(2023, 10, 1)


def forecast_daily_demand(
    spark: SparkSession,
    input_dir: str,
    history_start: date = REPORTING_START,
    first: date = FORECAST_START,
    last: date = REPORTING_END,
) -> DataFrame:
    """Return forecast and actual orders per product type for each day from `first` to `last`."""
    demand = checkpoint(daily_demand(RawFeeds(spark, input_dir)))
    return forecast(demand, history_start, first, last)


def daily_demand(feeds: CleanFeeds) -> DataFrame:
    """Count distinct `orders` per `product_type` and `day`, excluding products not in the catalog."""
    products = feeds.clean("products").select("row_no", "product_id", "product_type")
    order_lines = salted_join(
        feeds.clean("line_products"),
        get_latest_per_key(products, ["product_id"], ["row_no"]),
        "product_id",
        hot_left=feeds.hot("line_products", "product_id"),
    )
    # The collected sets are bounded by the number of types and dates, however many rows an order has.
    types_by_order = order_lines.groupBy("order_id").agg(
        collect_set("product_type").alias("types")
    )
    order_headers = feeds.clean("orders")
    dates_by_order = order_headers.groupBy("order_id").agg(
        collect_set("transaction_date").alias("days")
    )
    return (
        types_by_order.join(dates_by_order, "order_id")
        .withColumn("product_type", explode("types"))
        .withColumn("day", explode("days"))
        .groupBy("product_type", "day")
        .agg(count("*").alias("orders"))
    )


def forecast(
    demand: DataFrame, history_start: date, first: date, last: date
) -> DataFrame:
    """Train on the days from `history_start` to `first` (exclusive) and forecast `first` to `last`.

    A Poisson regression with trend, weekday and month effects models total demand, since a single
    product type has too few daily orders to estimate these effects. The total is then allocated to
    each type by its share of historical demand.
    """
    history = demand.where((col("day") >= history_start) & (col("day") < first))
    total_orders = history.agg(F.sum("orders")).first()[0]
    forecast_grid = (
        history.groupBy("product_type")
        .agg((F.sum("orders") / lit(total_orders)).alias("share"))
        .withColumn("day", explode(sequence(lit(first), lit(last))))
    )
    if total_orders:
        calendar = build_date_dimension(
            demand.sparkSession, history_start, first - timedelta(days=1)
        )
        daily_totals = (
            union_all([history, calendar.selectExpr("full_date AS day", "0 AS orders")])
            .groupBy("day")
            .agg(F.sum("orders").alias("label"))
        )
        regression = GeneralizedLinearRegression(
            family="poisson", regParam=1e-3, tol=1e-3
        )
        features = _calendar_features(first)
        model = regression.fit(
            checkpoint(daily_totals.select(feature_vector(features), "label"))
        )
        forecast_grid = forecast_grid.withColumn(
            "prediction", exp(linear_score(model, features))
        )
    else:
        forecast_grid = forecast_grid.withColumn("prediction", lit(0.0))
    return forecast_grid.join(demand, ["product_type", "day"], "left").selectExpr(
        "product_type",
        "day AS forecast_date",
        "zeroifnull(orders) AS actual_orders",
        "share * prediction AS forecast_orders",
    )


def _calendar_features(origin: date) -> list[Column]:
    features = [
        f"datediff(day, DATE '{origin}') / 365",
        *(f"double(weekday(day) = {weekday})" for weekday in range(7)),
        *(f"double(month(day) = {month})" for month in range(1, 13)),
    ]
    return [expr(feature) for feature in features]
