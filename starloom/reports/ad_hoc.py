"""Ad hoc SQL over a stored warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.schemas import DIMENSIONS, FACTS, STAGING_TABLES
from starloom.plans.staging import Staging
from starloom.plans.warehouse import Warehouse


def register_views(spark: SparkSession, folder: str) -> list[str]:
    """Register the staging and star schema tables in `folder` as temp views; return their names."""
    staging = Staging(spark, folder)
    warehouse = Warehouse(spark, folder)
    tables = {
        name: warehouse.read(name)
        for name in (*DIMENSIONS, *FACTS)
        if warehouse.has(name)
    }
    for name, table in STAGING_TABLES.items():
        if staging.has(table.feed):
            tables[name] = staging.clean(table.feed)
    if not tables:
        raise FileNotFoundError(f"there is no warehouse in {folder}")
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)


def query_warehouse(spark: SparkSession, folder: str, sql: str) -> DataFrame:
    """Run Spark SQL over a stored warehouse's staging tables, dimensions and facts."""
    register_views(spark, folder)
    return spark.sql(sql)
