"""Parse landing files into DataFrames of cells and records."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, get, lit, posexplode, size, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from starloom.functions.text import null_if_empty
from starloom.operators.skew import repartition_for_parallelism
from starloom.sources import formats
from starloom.sources.raw import (
    FILE_NAME_PATTERNS,
    HEADER_NAMES,
    get_source_columns,
    read_raw,
)


def has_extension(*extensions: str) -> Column:
    """Check whether `file_path` has one of the given extensions, ignoring case."""
    return col("file_path").rlike(rf"(?i)\.({'|'.join(extensions)})\z")


def matches_csv_name(path_col: str, name_pattern: str) -> Column:
    """Check whether `path_col` is a CSV file, in any directory, whose name matches the pattern."""
    return col(path_col).rlike(rf"(\A|/)({name_pattern})\.csv\z")


def flat_map_files(
    files: DataFrame,
    func: Callable[[dict, BinaryIO | None], Iterable[tuple]],
    result_ddl: str,
) -> DataFrame:
    """Emit one row per result of `func`, replacing `file_bytes` with the `result_ddl` columns.

    `func` receives a file's row and the open file. Results are emitted in bounded batches.
    """
    passthrough_fields = [field for field in files.schema if field.name != "file_bytes"]
    schema = StructType([*passthrough_fields, *StructType.fromDDL(result_ddl)])
    passthrough_cols = [field.name for field in passthrough_fields]
    row_type = to_arrow_type(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            for result in func(
                row, formats.open_file(row["file_bytes"], row.get("location"))
            ):
                buffer.append((*map(row.get, passthrough_cols), *result))
                buffer_size += 1 + sum(
                    len(value) for value in result if isinstance(value, list)
                )
                if buffer_size >= formats.CHUNK_ROWS:
                    yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                    buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return files.mapInArrow(process_batches, schema)


def decode_files(
    files: DataFrame, file_format: Column, as_csv: bool = False
) -> DataFrame:
    """Decode each file into chunks with `header`, row `labels`, `rows` and `error` columns.

    `first_row` is the chunk's row offset. If `files` has `part` and `parts` columns, each input
    row represents one split of a file, and offsets are relative to that split.
    """

    def decode_chunks(row: dict, file: BinaryIO | None) -> Iterator[tuple]:
        split_args = (row["part"], row["parts"]) if "part" in row else ()
        for chunk_index, chunk in enumerate(
            formats.decode(row["read_as"], file, as_csv, *split_args)
        ):
            yield chunk_index * formats.CHUNK_ROWS, *chunk

    result_ddl = f"first_row bigint, {formats.DECODED_TABLE_SCHEMA}"
    return flat_map_files(
        files.withColumn("read_as", file_format), decode_chunks, result_ddl
    ).drop("read_as")


def explode_records(chunks: DataFrame, path_col: str) -> DataFrame:
    """Explode decoded chunks into one row per `record`, with its path, `header` and `row_no`."""
    records = chunks.where("size(header) > 0").select("*", posexplode("rows"))
    return records.selectExpr(
        path_col, "first_row + pos AS row_no", "header", "col AS record"
    )


def extract_fields_by_header(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Replace `header` and `record` with the given fields, looked up in each file's own header.

    Missing columns and empty values become null. A record whose length differs from the header's
    is flagged `is_malformed` and all its values are null, since they can't be mapped to fields.
    """
    is_malformed = size("record") != size("header")
    field_cols = []
    for field in fields:
        position = (
            array_position("header", HEADER_NAMES.get(field, field)).cast("int") - 1
        )
        field_cols.append(
            null_if_empty(when(~is_malformed, get("record", position))).alias(field)
        )
    passthrough_cols = [
        column for column in records.columns if column not in ("header", "record")
    ]
    return records.select(
        *passthrough_cols, *field_cols, is_malformed.alias("is_malformed")
    )


def html_first_table_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the data cells of each HTML page's first table, with their column headers."""
    pages = _read_landing_files(spark, input_dir, has_extension("html"))
    return (
        decode_files(pages, lit("html"))
        .selectExpr(
            "file_path", "header", "first_row", "posexplode(rows) AS (place, cells)"
        )
        .selectExpr("*", "posexplode(cells) AS (column_index, cell_value)")
        .selectExpr(
            "file_path",
            "int(first_row + place) AS row_index",
            "column_index",
            "get(header, column_index) AS column_name",
            "cell_value",
        )
    )


def json_table_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract every cell from JSON files containing an array of records or an object of columns."""
    files = _read_landing_files(spark, input_dir, has_extension("json"))
    return (
        decode_files(files, lit("json"))
        .selectExpr(
            "file_path",
            "header",
            "inline(arrays_zip(labels, rows)) AS (row_label, cells)",
        )
        .selectExpr(
            "file_path",
            "row_label",
            "inline(arrays_zip(header, cells)) AS (column_name, cell_value)",
        )
    )


def scan_order_csv_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all order CSV files as one feed, with each record's file path and row number."""
    files = _read_landing_files(
        spark,
        input_dir,
        matches_csv_name("file_path", FILE_NAME_PATTERNS["raw_orders"]),
    )
    # Invalid encoding is the only reason a CSV file can fail to decode.
    chunks = decode_files(files.where("is_valid_utf8(string(file_bytes))"), lit("csv"))
    return extract_fields_by_header(
        explode_records(chunks, "file_path"), get_source_columns("raw_orders")
    )


def _read_landing_files(
    spark: SparkSession, input_dir: str, predicate: Column
) -> DataFrame:
    return repartition_for_parallelism(
        read_raw(spark, input_dir, "landing_files").where(predicate), "file_path"
    )
