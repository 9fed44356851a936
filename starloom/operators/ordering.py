"""Row numbers, ranks and lag/lead values, without sorting a table or a hot group in one task."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    expr,
    lead,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    spark_partition_id,
    struct,
    xxhash64,
)

from starloom.operators.skew import HotKeys, detect_hot_keys, salted_join
from starloom.sources.files import checkpoint

_KEY_BUCKETS = 1 << 14

# Lag/lead columns to add, as {row offset: {output column: source column}}.
_Neighbours = Mapping[int, Mapping[str, str]]


def add_global_row_number(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1, sorted by `order`, which should have no ties.

    Rows are range partitioned, numbered within each partition, and offset by the row count of the
    preceding partitions. The checkpoint fixes the sampled range bounds, so losing an executor
    can't change the numbers.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": spark_partition_id(), name: monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min(name), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1]["_range"] + 1 if partition_stats else 1)
    next_number = 1
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = next_number - first_id
        next_number += row_count
    row_number = expr(
        f"{name} + array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    return partitioned.withColumn(name, row_number).drop("_range")


def rank_descending(df: DataFrame, value_col: str, id_col: str, name: str) -> DataFrame:
    """Rank rows by descending `value_col`, with gaps after ties. `id_col` must be unique."""
    numbered = add_global_row_number(df, [desc(value_col), id_col], name)
    ranks = numbered.groupBy(value_col).agg(F.min(name).alias(name))
    return salted_join(numbered.drop(name), ranks, value_col)


def add_surrogate_keys(
    df: DataFrame, natural_key: Sequence[str], name: str, above: int = 0
) -> DataFrame:
    """Add a unique surrogate key greater than `above`, deterministic for a given set of rows.

    Rows are hashed into buckets and numbered within each, with keys interleaved across buckets.
    This takes one balanced shuffle and can't collide, but leaves gaps; use `add_global_row_number`
    for consecutive, ordered keys.
    """
    bucket = pmod(xxhash64(*natural_key), lit(_KEY_BUCKETS))
    row_number = F.row_number().over(Window.partitionBy("_lane").orderBy(*natural_key))
    surrogate_key = expr(f"{above} + (_place - 1L) * {_KEY_BUCKETS} + _lane + 1")
    numbered = df.withColumn("_lane", bucket).withColumn("_place", row_number)
    return numbered.select(surrogate_key.alias(name), *df.columns)


def add_group_row_number(
    df: DataFrame,
    group_by: Sequence[str],
    order: Sequence[str],
    name: str,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Number each group's rows from 1, sorted by `order`, which should have no ties.

    Also adds the lag of each `previous` column as `previous_<column>` and the lead of each
    `following` column as `next_<column>`. Unskewed groups use a window and stay partitioned by
    `group_by[0]`. Hot keys of that column, detected unless `hot` is given, are sorted across
    many tasks instead.
    """
    lag_lead = {
        -1: {f"previous_{column}": column for column in previous},
        1: {f"next_{column}": column for column in following},
    }
    if hot is None:
        hot = detect_hot_keys(df, group_by[0])
    if not hot:
        return _row_number_by_window(df, group_by, order, name, lag_lead)
    is_hot = hot.include(group_by[0])
    return _row_number_by_window(
        df.where(~is_hot), group_by, order, name, lag_lead
    ).unionByName(
        _row_number_by_range_partition(
            df.where(is_hot), group_by, order, name, lag_lead
        )
    )


def with_quantile_scores(
    df: DataFrame, metrics: Mapping[str, Column], num_bins: int
) -> DataFrame:
    """Add a quantile score from 1 to `num_bins` for each metric.

    A row scores 1, plus 1 for every full 1/`num_bins` of the rows with a strictly lower value,
    that is, for every quantile boundary it exceeds. One distributed sort finds the boundaries, and
    scoring then compares against literals. The metrics must share a data type, and `df` is scanned
    several times.
    """
    row_count = df.count()
    ranks = [
        math.ceil(Fraction(step * row_count, num_bins)) for step in range(1, num_bins)
    ]
    # Salt with a row hash so that a frequent value can be sorted across several tasks.
    values = df.select(
        posexplode(array(*metrics.values())).alias("merit", "value"),
        F.hash(*df.columns).alias("spread"),
    )
    positions = [i * row_count + rank for i in range(len(metrics)) for rank in ranks]
    bounds_df = add_global_row_number(values, values.columns, "place").where(
        col("place").isin(positions)
    )
    bounds = {row.place: row.value for row in bounds_df.collect()}
    scores = {}
    for index, (name, metric) in enumerate(metrics.items()):
        comparisons = [
            metric > lit(bounds.get(index * row_count + rank)) for rank in ranks
        ]
        scores[name] = sum((is_above.cast("int") for is_above in comparisons), lit(1))
    return df.withColumns(scores)


def _row_number_by_window(
    df: DataFrame,
    group_by: Sequence[str],
    order: Sequence[str],
    name: str,
    lag_lead: _Neighbours,
) -> DataFrame:
    window = Window.partitionBy(*group_by).orderBy(*order)
    new_cols = {name: F.row_number().over(window).cast("long")}
    for offset, columns in lag_lead.items():
        new_cols |= {
            alias: lead(c, offset).over(window) for alias, c in columns.items()
        }
    return (df.repartition(group_by[0]) if len(group_by) > 1 else df).withColumns(
        new_cols
    )


def _row_number_by_range_partition(
    df: DataFrame,
    group_by: Sequence[str],
    order: Sequence[str],
    name: str,
    lag_lead: _Neighbours,
) -> DataFrame:
    indexed = add_global_row_number(df, [*group_by, *order], name).withColumn(
        "_group", struct(*group_by)
    )
    numbered = indexed
    for offset, columns in lag_lead.items():
        if columns:
            aliased = [f"{column} AS {alias}" for alias, column in columns.items()]
            adjacent = indexed.selectExpr(
                "_group", f"{name} - ({offset}) AS {name}", *aliased
            )
            numbered = numbered.join(adjacent, ["_group", name], "left")
    # Safe to broadcast: one row per hot group, and there are few of those by construction.
    starts = broadcast(indexed.groupBy("_group").agg(F.min(name).alias("_start")))
    numbered = numbered.join(starts, "_group").withColumn(
        name, expr(f"{name} - _start + 1")
    )
    return numbered.drop("_group", "_start")
