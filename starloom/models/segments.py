"""Customer segmentation with k-means clustering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, count, expr, lit, stddev_pop

from starloom.models.linear import feature_vector
from starloom.plans.star import open_star_schema
from starloom.reports.customers import compute_rfm_metrics
from starloom.sources.files import checkpoint

MEASURES = ["recency_days", "order_count", "net_amount"]


def cluster_users(spark: SparkSession, folder: str, segments: int = 5) -> DataFrame:
    """Assign each buyer to a segment by recency, frequency and monetary value (RFM)."""
    return with_segments(
        checkpoint(compute_rfm_metrics(open_star_schema(spark, folder))),
        MEASURES,
        segments,
    )


def with_segments(
    df: DataFrame, feature_cols: Sequence[str], segments: int
) -> DataFrame:
    """Add a `segment` column by running k-means on `feature_cols`.

    The features are long-tailed and on different scales, so they are log-transformed and
    standardised first; otherwise a few big spenders would get segments of their own.
    """
    log_features = [
        expr(f"ln(1 + double(greatest({column}, 0)))") for column in feature_cols
    ]
    row_count, means, stddevs = df.agg(
        count("*"),
        array(*map(avg, log_features)),
        array(*map(stddev_pop, log_features)),
    ).first()
    if row_count == 0:
        return df.withColumn("segment", lit(0))
    scaled_features = [
        (feature - mean) / stddev if stddev > 1e-12 else lit(0.0)
        for feature, mean, stddev in zip(log_features, means, stddevs)
    ]
    features_df = df.select("*", feature_vector(scaled_features))
    k_means = KMeans(k=segments, predictionCol="segment", maxIter=50, tol=0.01, seed=0)
    return k_means.fit(features_df).transform(features_df).drop("features")
