"""Convert landing files to CSV as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.landing.convert import select_source_files, write_csv_files
from starloom.sources.batches import AppendTable
from starloom.sources.files import resolve_output_folder
from starloom.sources.raw import stream_raw
from starloom.streaming.runner import run_batches


def stream_landing_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert each incoming HTML, JSON or Parquet file to CSV and log the result exactly once.

    Replays are idempotent: a batch rewrites the same CSV files and overwrites its own log entries.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    folder = f"{output_dir}/streams/landing_files"
    log_table = AppendTable(
        spark,
        f"{folder}/log",
        """file_path string, modified_at timestamp_ntz, file_format string, csv_path string,
        status string, data_rows bigint, error string""",
    )

    def write_batch(files_df: DataFrame, batch_id: int) -> None:
        log_table.append(write_csv_files(files_df, output_dir), batch_id)

    run_batches(
        select_source_files(stream_raw(spark, input_dir, "landing_files")),
        folder,
        write_batch,
    )
    return log_table.read().drop("csv_path", "error")
