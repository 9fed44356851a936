"""Read source files from the departments' landing folders."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, lit, replace, substr

from starloom.operators.matching import union_all
from starloom.sources.files import qualify_path

# Larger files aren't loaded into a row. Tasks read them from storage in splits of about this size.
LARGE_FILE_BYTES = 32 * 1024**2


def read_source_files(
    spark: SparkSession, folder: str, large_file_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Read a folder recursively as one row per file, with relative `file_path` and `modified_at`.

    Small files are loaded into `file_bytes`. Large files get a `location` and a split count,
    `parts`, instead. This only affects how the decoder reads the bytes, not the decoded result.
    """
    root = qualify_path(spark, str(folder)).rstrip("/").replace(":///", ":/")
    escaped_root = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", root)
    files_df = spark.read.load(
        f"{escaped_root}/", "binaryFile", recursiveFileLookup=True
    )
    location = replace("path", lit(":///"), lit(":/"))
    metadata_columns = [
        substr(location, lit(len(root) + 2)).alias("file_path"),
        col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    ]
    is_large = col("length") > large_file_bytes
    num_parts = ceil(col("length") / large_file_bytes)
    small_df = files_df.where(~is_large).select(
        *metadata_columns, col("content").alias("file_bytes")
    )
    large_df = files_df.where(is_large).select(
        *metadata_columns, location.alias("location"), num_parts.alias("parts")
    )
    return union_all([small_df, large_df])
