"""Customer reports: revenue by segment and state, cohorts, RFM scores and identity resolution."""

from __future__ import annotations

from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    explode,
    expr,
    floor,
    lit,
    struct,
    trunc,
    when,
    zeroifnull,
)

from starloom.cleaning.feeds import RawFeeds
from starloom.functions.dates import key_to_date, month_index, month_key
from starloom.functions.money import TOTAL_TYPE, net_total, total_if
from starloom.operators.components import connected_components
from starloom.operators.ordering import with_quantile_scores
from starloom.operators.rollups import compute_subtotals
from starloom.operators.skew import salted_join
from starloom.plans.dimensions import UNKNOWN
from starloom.plans.star import StarSchema, open_star_schema
from starloom.sources.files import checkpoint
from starloom.sources.tables import materialize

SCORING_DAY = date(2023, 12, 31)
SCORE_LEVELS = 5

# Minimum age of each band, in descending order.
AGE_BANDS = {"65+": 65, "45-64": 45, "25-44": 25, "under 25": 0}
SEGMENT_ATTRIBUTES = ["user_type", "gender", "age_band"]

# Accounts that share a value in any of these columns are treated as one person or household.
LINKING_COLUMNS = ["credit_card_number", "device_address"]


def user_segment_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Build a cube of buyers, orders and revenue by user type, gender and age at order time.

    A rolled-up attribute is labelled 'ALL' and has its bit set in the `rolled_up` bitmask.
    """
    age = floor(expr("(date_key - user_birth_date_key) / 10000"))
    bands = [when(age >= min_age, band) for band, min_age in AGE_BANDS.items()]
    segment = struct(
        _coalesce_unknown("user_type").alias("user_type"),
        _coalesce_unknown("user_gender").alias("gender"),
        _coalesce_unknown(*bands).alias("age_band"),
    )
    orders = open_star_schema(spark, folder).orders(
        "user_type", "user_gender", "user_birth_date_key"
    )
    distinct_counts = {"buyer_count": "user_id", "order_count": "order_id"}
    return (
        compute_subtotals(
            orders, segment, _segment_groups, distinct_counts, ["order_amount"]
        )
        .withColumn("gross_amount", zeroifnull("order_amount").cast(TOTAL_TYPE))
        .drop("order_amount")
    )


def revenue_as_was_and_as_is(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue by the user's state at order time (as-was) and current state (as-is)."""
    star = open_star_schema(spark, folder)
    current_states = (
        star.versions("user").where("is_current").select("user_id", "state")
    )
    state_transitions = (
        star.lines("user_state")
        .groupBy("user_id", "user_state")
        .agg(F.sum("line_amount").alias("amount"))
        .join(current_states, "user_id", "left")
        .groupBy(
            _coalesce_unknown("user_state").alias("as_was"),
            _coalesce_unknown("state").alias("as_is"),
        )
        .agg(F.sum("amount").alias("amount"))
        .withColumn("has_moved", expr("as_was != as_is"))
    )
    is_as_was = expr("role = 'as_was'")
    has_moved = col("has_moved")
    return (
        state_transitions.unpivot(
            ["amount", "has_moved"], ["as_was", "as_is"], "role", "user_state"
        )
        .groupBy("user_state")
        .agg(
            total_if(is_as_was, "amount").alias("revenue_as_was"),
            total_if(~is_as_was, "amount").alias("revenue_as_is"),
            total_if(is_as_was & has_moved, "amount").alias("moved_out"),
            total_if(~is_as_was & has_moved, "amount").alias("moved_in"),
        )
    )


def user_cohort_retention(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute monthly retention for user cohorts defined by first order month."""
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return (
        RawFeeds(spark, input_dir)
        .clean("orders")
        .groupBy("user_id")
        # The set is bounded at one entry per calendar month, regardless of the user's order count.
        .agg(collect_set(trunc("transaction_date", "month")).alias("months"))
        .select(array_min("months").alias("first"), explode("months").alias("month"))
        .groupBy(
            month_key("first").alias("cohort_month"),
            (month_index("month") - month_index("first")).alias("months_since"),
        )
        .agg(count("*").alias("active_users"))
        .withColumn("cohort_users", cohort_users)
        .withColumn("retention", expr("active_users / cohort_users"))
    )


def compute_rfm_metrics(star: StarSchema, scoring_day: date = SCORING_DAY) -> DataFrame:
    """Compute each buyer's days since last order, order count and net spend as of `scoring_day`."""
    return (
        star.orders()
        .where(f"date_key <= {scoring_day:%Y%m%d}")
        .groupBy("user_id")
        .agg(
            datediff(lit(scoring_day), F.max(key_to_date())).alias("recency_days"),
            count_distinct("order_id").alias("order_count"),
            net_total().alias("net_amount"),
        )
    )


def user_rfm_scores(
    spark: SparkSession, folder: str, scoring_day: date = SCORING_DAY
) -> DataFrame:
    """Assign buyers quintile scores for recency, frequency and monetary value (5 is best)."""
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("order_count"),
        "monetary_score": col("net_amount"),
    }
    buyers = checkpoint(
        compute_rfm_metrics(open_star_schema(spark, folder), scoring_day)
    )
    decimal_metrics = {
        score_name: metric.cast(TOTAL_TYPE) for score_name, metric in metrics.items()
    }
    return with_quantile_scores(buyers, decimal_metrics, SCORE_LEVELS)


def user_identity_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster accounts that are linked, directly or transitively, by shared cards or devices."""
    return build_identity_clusters(RawFeeds(spark, input_dir).clean("users"))


def build_identity_clusters(users: DataFrame) -> DataFrame:
    """Return each user's cluster id (the smallest user id in the cluster) and cluster size.

    Users who share a card or device are linked only to the smallest user id among them, not
    pairwise, so a public device adds just one edge per user.
    """
    users = materialize(users.select("user_id", *LINKING_COLUMNS))
    identifiers = users.unpivot("user_id", LINKING_COLUMNS, "kind", "value").dropna()
    shared_identifiers = (
        identifiers.groupBy("value", "kind")
        .agg(F.min("user_id").alias("first_user"), F.max("user_id").alias("last_user"))
        .where("first_user != last_user")
    )
    edges = salted_join(identifiers, shared_identifiers, ["value", "kind"]).selectExpr(
        "user_id a", "first_user b"
    )
    user_components = materialize(
        users.select("user_id")
        .distinct()
        .join(
            connected_components(edges).toDF("user_id", "component"), "user_id", "left"
        )
        .withColumn("component", coalesce("component", "user_id"))
    )
    clusters = user_components.groupBy("component").agg(
        F.min("user_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return salted_join(user_components, clusters, "component").drop("component")


def _coalesce_unknown(*columns: Column | str) -> Column:
    return coalesce(*columns, lit(UNKNOWN))


def _segment_groups(segment: Column) -> Column:
    groups = []
    for grouping_id, rollup_flags in enumerate(
        product([False, True], repeat=len(SEGMENT_ATTRIBUTES))
    ):
        labels = [
            (lit("ALL") if is_rolled_up else segment[name]).alias(name)
            for name, is_rolled_up in zip(SEGMENT_ATTRIBUTES, rollup_flags)
        ]
        groups.append(struct(lit(grouping_id).alias("rolled_up"), *labels))
    return array(*groups)
