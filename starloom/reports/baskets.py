"""Market basket analysis. A basket is the set of products in one order."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from starloom.cleaning.feeds import RawFeeds
from starloom.operators.itemsets import find_frequent_itemsets
from starloom.operators.skew import detect_hot_keys, salted_join

MIN_BASKETS = 3
MIN_SUPPORT = Fraction(1, 1000)
MAX_BUNDLE_SIZE = 4


def product_pair_affinity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute confidence and lift for product pairs found in at least `MIN_BASKETS` baskets."""
    itemsets, total_baskets = find_frequent_itemsets(
        _load_basket_items(spark, input_dir), 2, MIN_BASKETS
    )
    pairs = base_pairs = itemsets.where("size(items) = 2").selectExpr(
        "get(items, 0) AS product_a",
        "get(items, 1) AS product_b",
        "basket_count AS pair_baskets",
    )
    for side in ("a", "b"):
        item_counts = itemsets.where("size(items) = 1").selectExpr(
            f"get(items, 0) AS product_{side}", f"basket_count AS {side}_baskets"
        )
        hot_keys = detect_hot_keys(base_pairs, f"product_{side}")
        pairs = salted_join(pairs, item_counts, f"product_{side}", hot_left=hot_keys)
    return pairs.selectExpr(
        "product_a",
        "product_b",
        "pair_baskets",
        "a_baskets",
        "b_baskets",
        "pair_baskets / a_baskets AS confidence",
        f"double(pair_baskets) * {total_baskets} / (double(a_baskets) * b_baskets) AS lift",
    )


def frequent_product_sets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find bundle candidates: itemsets of up to four products with at least 0.1% support."""
    basket_items = _load_basket_items(spark, input_dir)
    itemsets, total_baskets = find_frequent_itemsets(
        basket_items, MAX_BUNDLE_SIZE, MIN_BASKETS, MIN_SUPPORT
    )
    return itemsets.selectExpr(
        "items AS product_ids",
        "size(items) AS set_size",
        "basket_count",
        f"try_divide(basket_count, {total_baskets}) AS support",
    )


def _load_basket_items(spark: SparkSession, input_dir: str) -> DataFrame:
    lines = RawFeeds(spark, input_dir).clean("line_products")
    return lines.selectExpr("order_id AS basket", "product_id AS item")
