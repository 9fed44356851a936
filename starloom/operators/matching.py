"""Union, deduplication and join helpers for feeds that lack a unique key."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    explode,
    expr,
    lag,
    lead,
    lit,
    max_by,
    struct,
)

from starloom.operators.ordering import add_group_row_number
from starloom.operators.skew import HotKeys, detect_hot_keys, salted_join


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Like `union_all`, with a leading `label_col` that names each row's source DataFrame."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def summarise_each(
    label_col: str, dfs: Mapping[str, DataFrame], *aggregates: Column
) -> DataFrame:
    """Return one row per DataFrame, including empty ones, with its `row_count` and `aggregates`.

    All inputs share one aggregation, so many small DataFrames don't cost a stage each.
    """
    spark = next(iter(dfs.values())).sparkSession
    unioned = union_with_label(label_col, dfs).withColumn("_is_row", lit(True))
    labels = spark.range(0, 1, 1, 1).select(explode(lit(list(dfs))).alias(label_col))
    row_count = count("_is_row").alias("row_count")
    return union_all([unioned, labels]).groupBy(label_col).agg(row_count, *aggregates)


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by `key`, keeping the entire last row by `order`. Null keys compare as equal.

    Partial aggregation means a hot key sends only one row per task to the shuffle.
    """
    other_cols = [column for column in df.columns if column not in (*key, *order)]
    latest = df.groupBy(*key).agg(F.max(struct(*order, *other_cols)).alias("_last"))
    return latest.selectExpr(
        *(c if c in key else f"_last.{c} AS {c}" for c in df.columns)
    )


def join_by_position(
    left: DataFrame,
    right: DataFrame,
    key: str,
    order: Sequence[str],
    position: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Full outer join on `key` and each row's zero-based position within that key.

    Each side is sorted by the `order` columns it has. The result contains the key, the position,
    the columns unique to either side, and the `has_left` and `has_right` flags that identify
    unmatched rows. Both sides share one shuffle and stay partitioned by key unless any key is hot.
    """
    left_cols = [column for column in left.columns if column not in right.columns]
    right_cols = [column for column in right.columns if column not in left.columns]
    unioned = union_all(
        [
            left.selectExpr("*", "true AS has_left"),
            right.selectExpr("*", "true AS has_right"),
        ]
    )
    numbered = add_group_row_number(
        unioned, [key, "has_right"], order, position, hot=hot
    )
    # The left row of each pair sorts first and picks up the right row's values with lead().
    window = Window.partitionBy(key, position).orderBy("has_right")
    pairs = numbered.select(
        key,
        position,
        *left_cols,
        *(
            coalesce(lead(c).over(window), c).alias(c)
            for c in [*right_cols, "has_right"]
        ),
        "has_left",
        lag("has_left").over(window).alias("_is_second"),
    )
    return pairs.where("_is_second IS NULL").selectExpr(
        key,
        f"int({position} - 1) AS {position}",
        *left_cols,
        *right_cols,
        "has_left IS TRUE AS has_left",
        "has_right IS TRUE AS has_right",
    )


def join_best_match(
    df: DataFrame,
    candidates: DataFrame,
    key: str,
    prefer: str,
    newest: str,
    columns: Mapping[str, str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left join each row to the best candidate with the same `key`.

    The best candidate is the latest by `newest` that also matches on `prefer`, falling back to the
    latest for the key. `columns` maps output column names to candidate columns. Candidates are
    deduplicated per join key first, so the join never fans out.
    """
    if hot is None:
        hot = detect_hot_keys(df, key)
    payload = struct(*(expr(f"{source} AS {name}") for name, source in columns.items()))
    latest = max_by(payload, newest)
    fallback_matches = candidates.groupBy(key).agg(latest.alias("_by_key"))
    exact_matches = candidates.groupBy(key, prefer).agg(latest.alias("_exact"))
    joined = salted_join(df, fallback_matches, key, "left", hot_left=hot)
    joined = salted_join(joined, exact_matches, [key, prefer], "left", hot_left=hot)
    match_exprs = [f"coalesce(_exact, _by_key).{name} AS {name}" for name in columns]
    return joined.selectExpr(*(c for c in df.columns if c not in columns), *match_exprs)
