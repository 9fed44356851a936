"""Predict delivery delays and campaign offer uptake at order time.

Both models train on orders before a cutoff date and score the rest, returning the actual outcome
with each prediction for evaluation. Estimated arrival days and discounts are log-transformed so
that outliers from data entry errors don't dominate a linear model.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, log1p, month

from starloom.cleaning.feeds import RawFeeds
from starloom.models.classifier import predict_probability
from starloom.operators.skew import salted_join
from starloom.operators.versions import join_version_as_of
from starloom.plans.dimensions import build_member_history

CUTOFF_DAY = date(2023, 7, 1)


def predict_order_delay(
    spark: SparkSession, input_dir: str, cutoff: date = CUTOFF_DAY
) -> DataFrame:
    """Predict the probability of a delay from the estimated arrival days, merchant and month."""
    feeds = RawFeeds(spark, input_dir)
    orders = (
        feeds.clean("orders")
        .groupBy("order_id")
        .agg(
            F.min("transaction_date").alias("order_date"),
            log1p(F.min("estimated_arrival_days")).alias("estimate"),
        )
    )
    labels = (
        feeds.clean("order_delays")
        .groupBy("order_id")
        .agg(expr("max(delay_in_days) > 0 AS is_delayed"))
    )
    examples = (
        orders.join(labels, "order_id")
        .join(
            feeds.clean("order_merchants").select("order_id", "merchant_id"),
            "order_id",
            "left",
        )
        .withColumn("month", month("order_date"))
    )
    return predict_probability(
        examples,
        label="is_delayed",
        is_training=col("order_date") < cutoff,
        numbers=["estimate"],
        categories=["merchant_id", "month"],
        unit="order_id",
    ).selectExpr(
        "order_id", "order_date", "is_delayed", "probability AS delay_probability"
    )


def predict_campaign_uptake(
    spark: SparkSession, input_dir: str, cutoff: date = CUTOFF_DAY
) -> DataFrame:
    """Predict offer uptake probability from the discount and the user type as of the offer date."""
    feeds = RawFeeds(spark, input_dir)
    discounts = feeds.clean("campaigns").where("discount_pct IS NOT NULL")
    offers = salted_join(feeds.clean("order_campaigns"), discounts, "campaign_id")
    offers = offers.groupBy("order_id", "campaign_id").agg(
        F.min("transaction_date").alias("offer_date"),
        expr("bool_or(availed = 1) AS was_availed"),
        log1p(F.min("discount_pct")).alias("discount"),
    )
    buyers = (
        feeds.clean("orders").groupBy("order_id").agg(F.min("user_id").alias("user_id"))
    )
    examples = join_version_as_of(
        offers.join(buyers, "order_id", "left"),
        build_member_history(feeds, "user"),
        "user_id",
        col("offer_date"),
        {"user_type": "user_type"},
        feeds.hot("orders", "user_id"),
    )
    return predict_probability(
        examples,
        label="was_availed",
        is_training=col("offer_date") < cutoff,
        numbers=["discount"],
        categories=["user_type"],
        unit="order_id",
    ).selectExpr(
        "order_id",
        "campaign_id",
        "offer_date",
        "was_availed",
        "probability AS uptake_probability",
    )
