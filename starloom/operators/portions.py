"""Balanced partitioning of dated rows, shared by joins and month-partitioned writes."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, pmod, xxhash64, zeroifnull

from starloom.functions.dates import key_to_month

PARTITION_COLUMN = "_portion"

_ROWS_PER_PARTITION = 1_000_000


class MonthPartitioner:
    """Range partitioner by month, balanced using the row counts of a materialized DataFrame.

    Large months are split across partitions by a hash of `hash_cols`, and small months share one.
    Tables repartitioned by the same partitioner are co-partitioned, so they join on
    `PARTITION_COLUMN` and any additional keys without another shuffle.
    """

    def __init__(self, df: DataFrame, *hash_cols: Column | str):
        month = zeroifnull(key_to_month())
        month_ranges, total_rows = [], 0
        # Safe to collect: there is only one row per calendar month.
        for month_key, row_count in sorted(df.groupBy(month).count().collect()) or [
            (0, 1)
        ]:
            month_ranges.append(
                f"{month_key}, named_struct('start', {total_rows}L, 'size', {row_count}L)"
            )
            total_rows += row_count
        cores = df.sparkSession.sparkContext.defaultParallelism
        self._count = cores * math.ceil(total_rows / (cores * _ROWS_PER_PARTITION))
        month_range = expr(f"map({', '.join(month_ranges)})")[month]
        position = month_range["start"] + pmod(
            xxhash64(*hash_cols), month_range["size"]
        )
        self._portion = (position / math.ceil(total_rows / self._count)).cast("int")

    def label(self, df: DataFrame) -> DataFrame:
        """Add each row's partition ID as `PARTITION_COLUMN`."""
        return df.withColumn(PARTITION_COLUMN, self._portion)

    def arrange(self, labelled_df: DataFrame) -> DataFrame:
        """Repartition by the partition ID in `PARTITION_COLUMN`."""
        return labelled_df.repartitionById(self._count, col(PARTITION_COLUMN))
