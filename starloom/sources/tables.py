"""Sinks for tables that are fully overwritten.

Row counts are collected as observed metrics during the write, which avoids a second scan.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
)

from starloom.functions.dates import key_to_month
from starloom.sources.files import allocate_scratch_folder

log = logging.getLogger(__name__)

MONTH_COLUMN = "month_key"
CURRENT_PARTITION = "contents=current"

# IDs make up most of every table, and the default Snappy codec compresses them poorly.
PARQUET_OPTIONS = {"compression": "zstd"}

# RFC 4180 quoting; surrounding whitespace is preserved and nulls are written as empty fields.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class WriteResult:
    """The result of a completed write: a DataFrame over the written data, plus row counts."""

    rows: DataFrame
    row_count: int
    issue_count: int = 0

    @property
    def clean_count(self) -> int:
        """The number of rows not flagged as issues."""
        return self.row_count - self.issue_count


def write_table(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    is_issue: Column | None = None,
    **options: str,
) -> WriteResult:
    """Overwrite the table at `path`, counting rows that match `is_issue` as issues."""
    observed_df, observation = _observe_counts(df, is_issue)
    _build_writer(observed_df, file_format).options(**options).save(path)
    return _build_write_result(df, path, observation, file_format)


def materialize(df: DataFrame) -> DataFrame:
    """Write a large intermediate result to the shared folder and read it back.

    Unlike a checkpoint, the copy is columnar and has size statistics, so downstream queries can
    prune columns and choose a join strategy.
    """
    path = allocate_scratch_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned_by_issue(
    flagged_df: DataFrame, path: str, file_format: str = "parquet"
) -> WriteResult:
    """In one pass, replace clean rows in `is_issue=false` and issue rows in `is_issue=true`."""
    observed_df, observation = _observe_counts(flagged_df, col("is_issue"))
    _build_writer(observed_df, file_format).partitionBy("is_issue").save(path)
    return _build_write_result(flagged_df, path, observation, file_format)


def safe_overwrite_table(df: DataFrame, path: str) -> WriteResult:
    """Overwrite the table at `path`, preserving the existing data if the write fails.

    A static overwrite clears the folder before writing. Dynamic partition overwrite replaces
    partitions only after every task has succeeded, so the table is stored as a single partition.
    """
    partition_column, partition_value = CURRENT_PARTITION.split("=")
    partition_path = f"{path}/{CURRENT_PARTITION}"
    observed_df, observation = _observe_counts(
        df.withColumn(partition_column, lit(partition_value))
    )
    _build_writer(observed_df, partitions="dynamic").partitionBy(partition_column).save(
        path
    )
    if observation.get["row_count"] == 0:
        # Dynamic overwrite replaces nothing for empty input, so clear the partition explicitly.
        _build_writer(df.limit(0)).save(partition_path)
    return _build_write_result(df, partition_path, observation)


def rebalance_by_month(
    df: DataFrame, key_column: str | None = None, above: int = 0
) -> DataFrame:
    """Rebalance rows by the month of their `date_key` for `write_partitioned_by_month`.

    Rebalancing produces reasonably sized files regardless of each month's data volume.
    If given, `key_column` is populated with unique surrogate keys greater than `above`.
    """
    monthly_df = df.withColumn(MONTH_COLUMN, key_to_month()).hint(
        "rebalance", MONTH_COLUMN
    )
    return with_row_keys(monthly_df, key_column, above) if key_column else monthly_df


def with_row_keys(df: DataFrame, key_column: str, above: int = 0) -> DataFrame:
    """Assign unique surrogate keys greater than `above` to unkeyed rows, just before a write."""
    # Keys are generated in the write task itself, whose output is committed at most once.
    new_key = monotonically_increasing_id() + (above + 1)
    return df.withColumn(
        key_column,
        coalesce(key_column, new_key) if key_column in df.columns else new_key,
    )


def write_partitioned_by_month(monthly_df: DataFrame, path: str) -> WriteResult:
    """Overwrite the table at `path`, partitioned by month."""
    observed_df, observation = _observe_counts(monthly_df)
    _build_writer(observed_df).partitionBy(MONTH_COLUMN).save(path)
    return _build_write_result(observed_df, path, observation)


def _observe_counts(
    df: DataFrame, is_issue: Column | None = None
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    issue_metrics = (
        [] if is_issue is None else [count_if(is_issue).alias("issue_count")]
    )
    return (
        df.observe(observation, expr("count(*) AS row_count"), *issue_metrics),
        observation,
    )


def _get_format_options(file_format: str) -> dict:
    return CSV_OPTIONS if file_format == "csv" else PARQUET_OPTIONS


def _build_writer(
    df: DataFrame, file_format: str = "parquet", partitions: str = "static"
) -> DataFrameWriter:
    writer = df.write.format(file_format).mode("overwrite")
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    return writer.options(
        partitionOverwriteMode=partitions, **_get_format_options(file_format)
    )


def _build_write_result(
    df: DataFrame, path: str, observation: Observation, file_format: str = "parquet"
) -> WriteResult:
    reader = df.sparkSession.read.format(file_format).options(
        **_get_format_options(file_format)
    )
    result = WriteResult(reader.schema(df.schema).load(path), **observation.get)
    log.info("wrote %d rows to %s", result.row_count, path)
    return result
