"""Look up historical rows for each micro-batch's keys without shuffling the full history."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, spark_partition_id

from starloom.operators.key_sets import KeySet
from starloom.operators.skew import SALT_COLUMN, HotKeys, detect_hot_keys
from starloom.sources.batches import AppendTable
from starloom.sources.tables import materialize
from starloom.streaming.runner import run_batches

# Up to this many keys are pushed down as an IN filter, so the Parquet reader can skip pages.
MAX_IN_LIST_KEYS = 1000


def run_with_history(
    stream_df: DataFrame,
    key: str,
    folder: str,
    backlog_hot_keys: HotKeys,
    write_batch: Callable[[DataFrame, HotKeys, int], None],
) -> None:
    """Call `write_batch` with the full history of each batch's keys, the hot keys and the batch ID.

    Rows from the current batch are flagged `is_new`. History is retained indefinitely in files
    sorted by key, because a state store would cost several lookups per row and, by default,
    executor heap space. Batches are stored by ID, so a replayed batch overwrites its own rows.

    `backlog_hot_keys` are treated as hot in every batch, along with those detected in its history.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history_table = AppendTable(
            batch_df.sparkSession, f"{folder}/history", batch_df.schema
        )
        new_df = history_table.append(
            _range_partition_by_key(batch_df.where(isnotnull(key)), key), batch_id
        ).rows
        history_df = new_df.withColumn("is_new", lit(True))
        if batch_id:
            previous_df = _filter_to_batch_keys(
                history_table.read_batches(range(batch_id)).select(new_df.columns),
                new_df,
                key,
            )
            history_df = history_df.unionByName(
                materialize(previous_df).withColumn("is_new", lit(False))
            )
        write_batch(
            history_df, backlog_hot_keys | detect_hot_keys(history_df, key), batch_id
        )

    run_batches(stream_df, folder, process_batch, mode="append")


def _range_partition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Range-partition and sort by `key`, salting with the input partition ID to spread hot keys."""
    salted_df = df.withColumn(SALT_COLUMN, spark_partition_id())
    return (
        salted_df.repartitionByRange(key, SALT_COLUMN)
        .drop(SALT_COLUMN)
        .sortWithinPartitions(key)
    )


def _filter_to_batch_keys(
    history_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    keys_df = materialize(batch_df.select(key).distinct())
    key_values = [row[key] for row in keys_df.take(MAX_IN_LIST_KEYS + 1)]
    if len(key_values) <= MAX_IN_LIST_KEYS:
        return history_df.where(col(key).isin(key_values))
    return KeySet(keys_df, key).join(history_df)
