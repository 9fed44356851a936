"""Ingest CSV, HTML, JSON and Parquet files into raw tables, or directly into a cleaned feed."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    max_by,
    min_by,
    regexp_replace,
    size,
    struct,
    substring_index,
    when,
)

from starloom.cleaning.feeds import FEEDS
from starloom.cleaning.jobs import write_cleaned
from starloom.concurrency import run_concurrently
from starloom.landing.cells import (
    decode_files,
    extract_fields_by_header,
    matches_csv_name,
    explode_records,
)
from starloom.landing.convert import (
    SOURCE_FORMATS,
    select_csv_files,
    select_source_files,
    mark_up_to_date,
    exclude_up_to_date,
)
from starloom.operators.matching import summarise_each
from starloom.operators.ordering import add_global_row_number
from starloom.operators.quality import conform_to_schema
from starloom.operators.skew import salted_join, repartition_for_parallelism
from starloom.sources.files import resolve_output_folder
from starloom.sources.folders import LARGE_FILE_BYTES, read_source_files
from starloom.sources.formats import SPLIT_RECORD_ERROR, SPLITTABLE_FORMATS
from starloom.sources.raw import (
    FILE_NAME_PATTERNS,
    RAW_SCHEMAS,
    get_source_columns,
    get_raw_columns,
    raw_path,
    read_raw,
)
from starloom.sources.tables import WriteResult, materialize, write_table

log = logging.getLogger(__name__)

# Files in these formats are reported as unreadable rather than silently skipped.
UNSUPPORTED_FORMATS = ("xlsx", "pickle")

# The campaign file is not real CSV despite its extension; the cleaning step parses its lines.
_TEXT_TABLE = "raw_campaign_lines"

# Size of the `row_no` range reserved per file when a multi-file table has no `source_file` column.
_ROW_NUMBERS_PER_FILE = 1 << 36


def import_department_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    large_bytes: int = LARGE_FILE_BYTES,
) -> DataFrame:
    """Load a directory tree of department files into the raw tables that all other jobs read."""
    files = read_source_files(spark, input_dir, large_bytes)
    return _count_table_rows(
        files, import_files(files, resolve_output_folder(spark, output_dir))
    )


def import_landing_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the files in `landing_files` into raw tables and return each table's row count."""
    files = read_raw(spark, input_dir, "landing_files")
    return _count_table_rows(
        files, import_files(files, resolve_output_folder(spark, output_dir))
    )


def ingest_mixed_format_orders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest and clean CSV, HTML, JSON and Parquet order files as one feed."""
    target_dir = resolve_output_folder(spark, output_dir)
    files = read_raw(spark, input_dir, "landing_files")
    chunks = decode_latest_files(files, FILE_NAME_PATTERNS["raw_orders"], target_dir)
    raw_orders = extract_fields_by_header(
        explode_records(chunks, "csv_path"), get_source_columns("raw_orders")
    )
    orders = (
        FEEDS["orders"]
        .checked(raw_orders.drop("row_no", "is_malformed"))
        .drop("date_key")
    )
    return write_cleaned(orders, "delivered_orders", target_dir).rows


def import_files(
    files: DataFrame, output_dir: str, require_all: bool = False
) -> dict[str, WriteResult]:
    """Overwrite each raw table that has readable source files, and return the write results.

    With `require_all`, a table with no files raises an error, and a table with only unreadable
    files is written empty.
    """
    target_table = coalesce(
        *(
            when(matches_csv_name("csv_path", pattern), table)
            for table, pattern in FILE_NAME_PATTERNS.items()
        )
    )
    name_pattern = "|".join(FILE_NAME_PATTERNS.values())

    def collect_target_tables(df: DataFrame) -> set[str]:
        return {row[0] for row in df.select(target_table).distinct().collect()}

    if require_all and (
        missing_tables := FILE_NAME_PATTERNS.keys()
        - collect_target_tables(_select_candidate_files(files, name_pattern))
    ):
        raise FileNotFoundError(
            f"no file was delivered for {', '.join(sorted(missing_tables))}"
        )
    chunks = decode_latest_files(files, name_pattern, output_dir)

    def write_raw_table(table: str) -> tuple[str, WriteResult]:
        rows = _build_raw_rows(
            explode_records(chunks.where(target_table == table), "csv_path"), table
        )
        return table, write_table(rows, raw_path(output_dir, table))

    tables_to_write = (
        FILE_NAME_PATTERNS if require_all else collect_target_tables(chunks)
    )
    return dict(
        run_concurrently(
            files.sparkSession,
            [partial(write_raw_table, table) for table in tables_to_write],
        )
    )


def decode_latest_files(
    files: DataFrame, name_pattern: str, output_dir: str
) -> DataFrame:
    """Decode the files matching `name_pattern` into chunks, keeping one file per `csv_path`.

    A readable source takes precedence over an older CSV of the same name. Files that can't be
    fully read are recorded in `broken_files` and excluded entirely.
    """
    candidates = _select_candidate_files(files, name_pattern)
    manifest = mark_up_to_date(
        candidates.where("file_format != 'csv'"), select_csv_files(files)
    )
    chunks = _decode_in_parts(exclude_up_to_date(candidates, manifest))

    split_stats = chunks.groupBy("csv_path", "file_path", "file_format", "part").agg(
        F.sum(size("rows")).alias("row_count"), F.min("error").alias("error")
    )
    file_window = Window.partitionBy("csv_path", "file_path")
    split_stats = split_stats.withColumns(
        {
            "rows_before": F.sum("row_count").over(file_window.orderBy("part"))
            - col("row_count"),
            "error": min_by("error", when(isnotnull("error"), col("part"))).over(
                file_window
            ),
        }
    )
    split_stats = materialize(split_stats)
    _report_unreadable_files(
        split_stats.where("part = 0 AND error IS NOT NULL"), output_dir
    )

    precedence = struct(expr("file_format != 'csv'"), "file_path")
    preferred_path = max_by("file_path", precedence).over(
        Window.partitionBy("csv_path")
    )
    selected_splits = (
        split_stats.where("error IS NULL")
        .withColumn("winner", preferred_path)
        .where("file_path = winner")
    )
    selected_splits = materialize(
        selected_splits.select("file_path", "part", "rows_before")
    )
    selected_chunks = chunks.join(selected_splits, ["file_path", "part"])
    return selected_chunks.withColumn(
        "first_row", col("first_row") + col("rows_before")
    )


def _select_candidate_files(files: DataFrame, name_pattern: str) -> DataFrame:
    return select_source_files(
        files, ("csv", *SOURCE_FORMATS, *UNSUPPORTED_FORMATS)
    ).where(
        matches_csv_name("csv_path", name_pattern)
        & expr("file_format != 'csv' OR file_path = csv_path")
    )


def _decode_in_parts(files: DataFrame) -> DataFrame:
    """Decode files, processing the splits (`parts`) of large files in parallel.

    A CSV split starts at a line boundary. That is also a record boundary unless the previous split
    ends inside a quoted field, in which case the file is decoded again as a single split.
    """
    is_text = matches_csv_name("file_path", FILE_NAME_PATTERNS[_TEXT_TABLE])
    read_format = when(is_text, "text").otherwise(col("file_format"))

    def decode_splits(df: DataFrame, num_splits: Column) -> DataFrame:
        splits = df.withColumn("parts", coalesce(num_splits, lit(1)).cast("int"))
        splits = splits.withColumn("part", expr("explode(sequence(0, parts - 1))"))
        return materialize(
            decode_files(
                repartition_for_parallelism(splits, "file_path", "part"),
                read_format,
                as_csv=True,
            )
        )

    if "parts" not in files.columns:
        return decode_splits(files, lit(1))
    chunks = decode_splits(
        files, when(read_format.isin(*SPLITTABLE_FORMATS), col("parts"))
    )
    retry_paths = materialize(
        chunks.where(col("error") == SPLIT_RECORD_ERROR).select("file_path")
    )
    if retry_paths.isEmpty():
        return chunks
    retried_chunks = decode_splits(
        files.where("parts > 1").join(retry_paths, "file_path", "semi"), lit(1)
    )
    return chunks.join(retry_paths, "file_path", "anti").unionByName(retried_chunks)


def _report_unreadable_files(unreadable_files: DataFrame, output_dir: str) -> None:
    path = f"{output_dir}/broken_files"
    if count := write_table(
        unreadable_files.select("file_path", "error"), path
    ).row_count:
        log.warning("%d files could not be read; they are listed in %s", count, path)


def _count_table_rows(
    files: DataFrame, write_results: dict[str, WriteResult]
) -> DataFrame:
    empty_tables = dict.fromkeys(FILE_NAME_PATTERNS, files.select().limit(0))
    return summarise_each(
        "table_name",
        empty_tables
        | {table: result.rows.select() for table, result in write_results.items()},
    )


def _build_raw_rows(records: DataFrame, table: str) -> DataFrame:
    """Build a raw table's rows from decoded records. Files are ordered by their full path."""
    rows = extract_fields_by_header(records, get_source_columns(table))
    columns = get_raw_columns(table)
    if table == "raw_user_files":
        # Rows at the same position in a directory's three customer files must share a `row_no`.
        main_file = regexp_replace("csv_path", r"[^/]+\z", "user_data.csv")
        file_name = substring_index("csv_path", "/", -1)
        rows = _renumber_rows(
            rows.withColumns({"source_file": file_name, "part": main_file})
        )
    elif "source_file" in columns:
        rows = rows.withColumn("source_file", col("csv_path"))
    elif "row_no" in columns:
        rows = _renumber_rows(rows.withColumn("part", col("csv_path")))
    return conform_to_schema(rows, RAW_SCHEMAS[table])


def _renumber_rows(rows: DataFrame) -> DataFrame:
    """Offset `row_no` so that it increases across successive `part` values."""
    ranked_parts = add_global_row_number(
        rows.select("part").distinct(), ["part"], "place"
    )
    row_no = expr(f"(place - 1) * {_ROW_NUMBERS_PER_FILE} + row_no")
    return salted_join(rows, materialize(ranked_parts), "part").withColumn(
        "row_no", row_no
    )
