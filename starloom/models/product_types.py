"""Predict a product's type from its name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    desc,
    explode_outer,
    expr,
    lit,
    lower,
    regexp_extract_all,
)

from starloom.cleaning.feeds import RawFeeds
from starloom.operators.matching import union_with_label
from starloom.operators.skew import salted_join
from starloom.plans.dimensions import infer_late_arriving_products, deduplicate_products
from starloom.sources.tables import materialize

_PRODUCT = ["product_id", "product_name"]

# Hold out every fifth catalog product from training to measure accuracy.
HOLDOUT_CONDITION = "row_no % 5 = 0"


def impute_product_type(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict types for sold products missing from the catalog, and for the holdout set."""
    feeds = RawFeeds(spark, input_dir)
    catalog = materialize(deduplicate_products(feeds.clean("products")))
    targets = union_with_label(
        "product_role",
        {
            "held_out": catalog.where(HOLDOUT_CONDITION).selectExpr(
                *_PRODUCT, "product_type AS listed_type"
            ),
            "unlisted": infer_late_arriving_products(
                feeds.clean("line_products"), catalog
            ).select(*_PRODUCT),
        },
    )
    return predict_types(catalog.where(f"NOT {HOLDOUT_CONDITION}"), targets).select(
        *_PRODUCT, "product_role", "listed_type", "predicted_type"
    )


def predict_types(training: DataFrame, targets: DataFrame) -> DataFrame:
    """Add `predicted_type` to distinct targets by a weighted vote of the words in their names.

    A word's vote for a type is the square of that type's share of the names containing the word,
    so discriminative nouns outweigh brands and adjectives common to many types. A name with no
    known words falls back to the most frequent type.
    """
    counts = (
        _words(training).dropna(subset=["word"]).groupBy("word", "product_type").count()
    )
    share = col("count") / (F.sum("count").over(Window.partitionBy("word")) + 1)
    # Integer votes make the sum order-independent, so identical names get the same prediction.
    votes = counts.select(
        "word", "product_type", ceil(1e9 * share * share).alias("votes")
    )
    types_by_frequency = (
        training.groupBy("product_type").count().orderBy(desc("count"), "product_type")
    )
    most_frequent_type = types_by_frequency.select("product_type").limit(1).scalar()
    return (
        salted_join(_words(targets), materialize(votes), "word", "left")
        .groupBy(*targets.columns, "product_type")
        .agg(F.sum("votes").alias("votes"))
        .groupBy(*targets.columns)
        .agg(expr("max(struct(votes, product_type)).product_type AS predicted_type"))
        .withColumn("predicted_type", coalesce("predicted_type", most_frequent_type))
    )


def _words(products: DataFrame) -> DataFrame:
    words = regexp_extract_all(lower("product_name"), lit(r"[\p{L}\p{N}]+"), 0)
    return products.withColumn("word", explode_outer(array_distinct(words)))
