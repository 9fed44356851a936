"""Exact frequent itemset mining that extends itemsets one item at a time.

Each frequent itemset keeps a projected database: the suffixes of the baskets that contain it, as
in Pei et al., "PrefixSpan" (2001). Larger itemsets are counted from those suffixes, so candidates
with an infrequent prefix are never generated. Items are encoded as integers, and candidate counts
are partially aggregated before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    bit_or,
    col,
    collect_list,
    count,
    desc,
    element_at,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sort_array,
    when,
    xxhash64,
)

from starloom.operators.matching import union_all
from starloom.operators.ordering import add_global_row_number
from starloom.operators.skew import detect_hot_keys, salted_join
from starloom.sources.tables import materialize

# Baskets with more items are split into blocks of about this size, not collected into one row.
LARGE_BASKET_THRESHOLD = 500

# The largest baskets skip candidate generation and are only probed for itemsets found in other
# baskets. Each takes one bit of a long bitmap, which limits their number.
_MAX_BITMAP_BASKETS = 62


def find_frequent_itemsets(
    df: DataFrame,
    max_size: int,
    min_baskets: int,
    min_support: float = 0,
    large_basket: int = LARGE_BASKET_THRESHOLD,
) -> tuple[DataFrame, int]:
    """Find itemsets of up to `max_size` items that meet both `min_baskets` and `min_support`.

    `df` has the columns `basket` and `item`; duplicates are ignored. Returns a DataFrame with each
    itemset's sorted `items` and `basket_count`, and the total number of baskets.
    """
    df = materialize(df.selectExpr("basket", "item AS name").distinct())
    basket_sizes = df.groupBy("basket").count()
    total_baskets = basket_sizes.count()
    min_count = max(min_baskets, math.ceil(total_baskets * min_support))
    oversized = materialize(basket_sizes.where(f"count > {large_basket}"))

    # Excluding fewer than `min_count` baskets ensures every frequent itemset occurs in another one.
    by_size = oversized.orderBy(desc("count"), "basket")
    bitmap_baskets = [
        row.basket for row in by_size.take(min(min_count - 1, _MAX_BITMAP_BASKETS))
    ]
    singletons = materialize(
        add_global_row_number(
            _find_frequent_items(df, min_count, bitmap_baskets), ["name"], "item"
        )
    )
    item_codes = singletons.select("name", "item")
    encoded = salted_join(df, item_codes, "name").select("basket", "item")
    block_counts = oversized.selectExpr(
        "basket", f"int(ceil(count / {large_basket})) AS blocks"
    )
    encoded = salted_join(
        encoded, block_counts, "basket", "left", detect_hot_keys(df, "basket")
    )

    sources = [_ProjectedBaskets(encoded.where("blocks IS NULL"))]
    if oversized.count() > len(bitmap_baskets):
        is_split = isnotnull("blocks") & ~col("basket").isin(bitmap_baskets)
        sources.append(_PartitionedBaskets(materialize(encoded.where(is_split))))
    levels = [
        singletons.selectExpr("array(item) AS items", "basket_count", "probed_in")
    ]
    for size in range(2, max_size + 1):
        if size > 2:
            for source in sources:
                source.advance(levels[-1])
        candidates = union_all(source.extensions() for source in sources)
        levels.append(
            materialize(
                _count_extended_itemsets(
                    candidates, levels[-1], singletons, min_count, bool(bitmap_baskets)
                )
            )
        )
    return materialize(_decode_itemsets(union_all(levels), item_codes)), total_baskets


class _ProjectedBaskets:
    """Projected database of regular baskets: each frequent `prefix` with its suffixes (`rest`)."""

    def __init__(self, df: DataFrame):
        baskets = df.groupBy("basket").agg(
            sort_array(collect_list("item")).alias("rest")
        )
        roots = materialize(
            baskets.selectExpr("slice(rest, 1, 0) AS prefix", "rest", "1L AS baskets")
        )
        self._rests = self._extended(roots)

    def extensions(self) -> DataFrame:
        """Return each `item` that extends a `prefix`, with a partial count in `baskets`."""
        return self._rests.select("prefix", "baskets", explode("rest").alias("item"))

    def advance(self, itemsets: DataFrame) -> None:
        """Use the frequent `itemsets` as the new prefixes and merge identical suffixes."""
        next_items = itemsets.groupBy(
            expr("slice(items, 1, size(items) - 1) AS prefix")
        ).agg(collect_list(element_at("items", -1)).alias("followers"))
        suffixes = (
            _join_on_prefix(self._rests, materialize(next_items))
            .groupBy("prefix", array_intersect("rest", "followers").alias("rest"))
            .agg(F.sum("baskets").alias("baskets"))
        )
        self._rests = self._extended(materialize(suffixes.where("size(rest) > 1")))

    @staticmethod
    def _extended(suffixes: DataFrame) -> DataFrame:
        next_suffix = expr("slice(rest, place + 2, size(rest)) AS rest")
        return (
            suffixes.selectExpr("*", "posexplode(rest) AS (place, item)")
            .where("place + 1 < size(rest)")
            .select(_extend_prefix(), next_suffix, "baskets")
        )


class _PartitionedBaskets:
    """Candidate generator for large baskets that joins prefixes to blocks of items in parallel."""

    def __init__(self, df: DataFrame):
        block = pmod(F.hash("item"), col("blocks")).alias("block")
        self._blocks = df.groupBy("basket", block).agg(
            collect_list("item").alias("rest")
        )
        self._prefixes = df.selectExpr("basket", "blocks", "array(item) AS prefix")

    def extensions(self) -> DataFrame:
        replicated = self._prefixes.withColumn(
            "block", expr("explode(sequence(0, blocks - 1))")
        )
        # Rows only explode after this shuffle, so AQE must not coalesce its small partitions.
        num_partitions = int(
            replicated.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        next_items = (
            "explode(filter(rest, item -> item > element_at(prefix, -1))) AS item"
        )
        return (
            replicated.repartition(num_partitions, "basket", "block")
            .join(self._blocks.hint("merge"), ["basket", "block"])
            .selectExpr("basket", "blocks", "prefix", "1L AS baskets", next_items)
        )

    def advance(self, itemsets: DataFrame) -> None:
        extended = self.extensions().select("basket", "blocks", _extend_prefix())
        self._prefixes = materialize(
            _join_on_prefix(extended, itemsets.selectExpr("items AS prefix"))
        )


def _find_frequent_items(
    df: DataFrame, min_count: int, bitmap_baskets: list
) -> DataFrame:
    """Return frequent items with a `probed_in` bitmap of the `bitmap_baskets` containing them."""
    bit = lit(0).cast("long")
    for position, basket in enumerate(bitmap_baskets):
        bit = when(col("basket") == basket, 1 << position).otherwise(bit)
    counts = df.groupBy("name").agg(
        count("*").alias("basket_count"), bit_or(bit).alias("probed_in")
    )
    return counts.where(f"basket_count >= {min_count}")


def _count_extended_itemsets(
    extensions: DataFrame,
    prefixes: DataFrame,
    singletons: DataFrame,
    min_count: int,
    has_bitmaps: bool,
) -> DataFrame:
    """Count the one-item extensions of `prefixes` and return the frequent ones."""
    counts = extensions.groupBy("prefix", "item").agg(
        F.sum("baskets").alias("basket_count"), lit(0).cast("long").alias("probed_in")
    )
    if has_bitmaps:
        counts = materialize(counts)
        prefix_bitmaps = prefixes.selectExpr(
            "items AS prefix", "probed_in AS with_prefix"
        )
        item_bitmaps = singletons.selectExpr("item", "probed_in AS with_item")
        with_prefix = _join_on_prefix(counts, prefix_bitmaps)
        joined = salted_join(
            with_prefix, item_bitmaps, "item", hot_left=detect_hot_keys(counts, "item")
        )
        counts = joined.withColumn("probed_in", expr("with_prefix & with_item"))
    return counts.selectExpr(
        "array_append(prefix, item) AS items",
        "basket_count + bit_count(probed_in) AS basket_count",
        "probed_in",
    ).where(f"basket_count >= {min_count}")


def _decode_itemsets(itemsets: DataFrame, item_codes: DataFrame) -> DataFrame:
    exploded = itemsets.select("items", "basket_count", explode("items").alias("item"))
    return (
        salted_join(exploded, item_codes, "item")
        .groupBy("items", "basket_count")
        .agg(sort_array(collect_list("name")).alias("names"))
        .selectExpr("names AS items", "basket_count")
    )


def _join_on_prefix(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Run a salted join on `prefix`, with its hash as the first key as hot keys must be scalars."""
    left, right = (side.withColumn("lead", xxhash64("prefix")) for side in (df, lookup))
    return salted_join(left, right, ["lead", "prefix"]).drop("lead")


def _extend_prefix() -> Column:
    return array_append("prefix", col("item")).alias("prefix")
