"""Convert HTML, JSON and Parquet source files to CSV."""

from __future__ import annotations

from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    lower,
    regexp_replace,
    substring_index,
)

from starloom.landing.cells import has_extension, flat_map_files
from starloom.operators.matching import union_all
from starloom.operators.skew import fits_broadcast, repartition_for_parallelism
from starloom.sources import formats
from starloom.sources.batches import AppendTable
from starloom.sources.files import resolve_output_folder, qualify_path
from starloom.sources.folders import read_source_files
from starloom.sources.raw import read_raw
from starloom.sources.tables import WriteResult, materialize

SOURCE_FORMATS = ("html", "json", "parquet")
_CONVERSION_LOG_SCHEMA = """file_path string, modified_at timestamp_ntz, csv_path string, status string,
    data_rows bigint, error string"""


def csv_path() -> Column:
    """Return `file_path` with its extension replaced by `.csv`."""
    return regexp_replace("file_path", r"\.[^.]*\z", ".csv")


def select_source_files(
    files: DataFrame, extensions: tuple[str, ...] = SOURCE_FORMATS
) -> DataFrame:
    """Filter files by extension and add their `file_format` and target `csv_path`."""
    extension = lower(substring_index("file_path", ".", -1))
    matching_files = files.where(has_extension(*extensions))
    return matching_files.withColumns(
        {"file_format": extension, "csv_path": csv_path()}
    )


def select_csv_files(files: DataFrame) -> DataFrame:
    """Return the `csv_path` and `modified_at` of files that arrived as CSV."""
    csv_files = files.where(col("file_path").endswith(".csv"))
    return csv_files.selectExpr("file_path AS csv_path", "modified_at")


def mark_up_to_date(sources: DataFrame, existing_csvs: DataFrame) -> DataFrame:
    """Flag each source as `is_up_to_date` if its CSV in `existing_csvs` is at least as recent.

    Only paths and timestamps are read, and the resulting manifest is materialized.
    """
    latest_csvs = existing_csvs.groupBy("csv_path").agg(
        F.max("modified_at").alias("csv_modified_at")
    )
    is_up_to_date = expr("coalesce(csv_modified_at >= modified_at, false)")
    manifest = sources.select("file_path", "modified_at", "csv_path").join(
        latest_csvs, "csv_path", "left"
    )
    return materialize(manifest.withColumn("is_up_to_date", is_up_to_date))


def exclude_up_to_date(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the pending files, dropping the contents of up-to-date files at the scan.

    This requires either the up-to-date or the pending list to be small enough to broadcast.
    Otherwise, only files older than every pending file are dropped early; a join removes the rest.
    """
    up_to_date = manifest.where("is_up_to_date").select("file_path")
    if fits_broadcast(up_to_date) or fits_broadcast(
        up_to_date := materialize(up_to_date)
    ):
        return files.join(broadcast(up_to_date), "file_path", "anti")
    pending = materialize(
        files.select("file_path", "modified_at").join(up_to_date, "file_path", "anti")
    )
    recent_files = files.where(
        col("modified_at") >= pending.agg(F.min("modified_at")).scalar()
    )
    return recent_files.join(
        broadcast(pending) if fits_broadcast(pending) else pending, "file_path", "semi"
    )


def write_csv_files(sources: DataFrame, output_dir: str) -> DataFrame:
    """Write each source as CSV, replacing `file_bytes` with `status`, `data_rows` and `error`.

    Writes are lazy: tasks write to `converted/<csv_path>` when the result is evaluated.
    """
    converted_dir = qualify_path(sources.sparkSession, f"{output_dir}/converted")

    def convert_file(row: dict, file: BinaryIO | None) -> list[tuple]:
        return [
            formats.convert_to_csv(
                row["file_format"], file, converted_dir, row["csv_path"]
            )
        ]

    results = flat_map_files(
        repartition_for_parallelism(sources, "file_path"),
        convert_file,
        "data_rows bigint, error string",
    )
    return results.withColumn(
        "status", expr("if(error IS NULL, 'converted', 'failed')")
    )


def convert_deliveries(files: DataFrame, output_dir: str) -> WriteResult:
    """Convert the sources that have no up-to-date CSV, and log the status of every source.

    A CSV is up to date if it arrived no earlier than its source, or if the log shows that a
    previous run with the same output directory generated it from a source at least as recent.
    """
    conversion_log = AppendTable(
        files.sparkSession, f"{output_dir}/conversion_log", _CONVERSION_LOG_SCHEMA
    )
    converted_csvs = (
        conversion_log.read()
        .where("status = 'converted'")
        .select("csv_path", "modified_at")
    )
    sources = select_source_files(files)
    manifest = mark_up_to_date(
        sources, select_csv_files(files).unionByName(converted_csvs)
    )
    skipped = manifest.where("is_up_to_date").withColumn("status", lit("skipped"))
    pending = exclude_up_to_date(sources, manifest)
    results = union_all([write_csv_files(pending, output_dir), skipped])
    is_failed = expr("status = 'failed'")
    return conversion_log.append(
        results, conversion_log.next_batch(), is_issue=is_failed
    )


def convert_landing_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the files in `landing_files` to CSV; report each as converted, skipped or failed."""
    files = read_raw(spark, input_dir, "landing_files")
    return convert_deliveries(
        files, resolve_output_folder(spark, output_dir)
    ).rows.drop("modified_at")


def convert_department_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert HTML, JSON and Parquet files in a directory tree to CSV, skipping up-to-date ones."""
    files = read_source_files(spark, input_dir)
    return convert_deliveries(
        files, resolve_output_folder(spark, output_dir)
    ).rows.drop("modified_at")
