"""End-to-end pipeline from department source files to fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.cleaning.feeds import RawFeeds
from starloom.landing.ingest import import_files
from starloom.plans.refresh import Refresh
from starloom.plans.warehouse import Warehouse, resolve_order_natural_keys
from starloom.sources.files import exists
from starloom.sources.folders import read_source_files
from starloom.sources.raw import RAW_SCHEMAS, raw_path


def warehouse_from_department_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the files of all eleven feeds, refresh the warehouse, and return the order fact.

    `input_dir` is either the departments' directory tree or contains a `department_files` table with
    one row per file. Corrupt files are listed in `broken_files`, and a feed with no files is an error.
    Raw tables are written to `raw` in the output directory, and stage row counts to the journal.
    """
    if exists(spark, table_path := raw_path(input_dir, "department_files")):
        files_df = spark.read.schema(RAW_SCHEMAS["landing_files"]).parquet(table_path)
    else:
        files_df = read_source_files(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    raw_dir = f"{warehouse.output_dir}/raw"
    import_files(files_df, raw_dir, require_all=True)
    Refresh(RawFeeds(spark, raw_dir), warehouse, convert=False).run()
    return resolve_order_natural_keys(warehouse)
