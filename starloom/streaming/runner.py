"""Run a streaming query until it has caught up, writing each micro-batch with `foreachBatch`."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import current_timestamp, expr

from starloom.sources.files import scratch_scope

# Trigger interval, e.g. "1 minute". If set, the query keeps running and polls for new files.
INTERVAL_SETTING = "spark.starloom.streamInterval"


def run_batches(
    stream: DataFrame,
    folder: str,
    store: Callable[[DataFrame, int], None],
    mode: str = "update",
) -> None:
    """Process the data that has arrived since the last checkpoint in `folder`, then return.

    Spark logs each batch's files before running it and replays an unfinished batch with the same
    batch ID. `store` keys its writes by that ID, so an interruption never loses or duplicates rows.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            store(batch_df, batch_id)

    interval = stream.sparkSession.conf.get(INTERVAL_SETTING, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def aggregate_running_totals(
    stream: DataFrame, key_columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute running `aggregates` per key, setting `is_new` in the first batch with that key.

    Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle, so a hot key
    doesn't overload one task. Batches are identified by their logged timestamp, stable on replay.
    """
    is_new = expr("min(_batch_time) = max(_batch_time) AS is_new")
    timestamped_df = stream.withColumn("_batch_time", current_timestamp())
    return timestamped_df.groupBy(*key_columns).agg(is_new, *aggregates)
