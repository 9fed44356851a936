"""The staging area: typed tables of clean rows, from which dimensions and facts are built."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from starloom.cleaning.feeds import FEEDS, CleanFeeds, RawFeeds
from starloom.concurrency import run_concurrently
from starloom.operators.matching import summarise_each
from starloom.operators.quality import conform_to_schema
from starloom.plans.lines import build_clean_line_source
from starloom.plans.schemas import STAGING_TABLES
from starloom.sources.files import exists, resolve_output_folder
from starloom.sources.tables import CURRENT_PARTITION, WriteResult, safe_overwrite_table

FEED_TO_TABLE = {table.feed: name for name, table in STAGING_TABLES.items()}


class Staging(CleanFeeds):
    """The staging tables under an output folder, accessed by source feed name."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark)
        self.folder = f"{output_dir}/staging"

    def load(self, feed: str, clean_df: DataFrame) -> WriteResult:
        """Create or overwrite a feed's staging table, preserving the existing data on failure."""
        name = FEED_TO_TABLE[feed]
        self._forget_hot(feed)
        return safe_overwrite_table(
            conform_to_schema(clean_df, STAGING_TABLES[name].columns),
            f"{self.folder}/{name}",
        )

    def clean(self, feed: str) -> DataFrame:
        """Read a feed's staging table."""
        reader = self.spark.read.schema(STAGING_TABLES[FEED_TO_TABLE[feed]].columns)
        return reader.parquet(self.path(feed))

    def has(self, feed: str) -> bool:
        """Return whether a feed has been staged."""
        return exists(self.spark, self.path(feed))

    def summary(self) -> DataFrame:
        """Return each table's row count and distinct id count, read back from storage."""
        ids_by_table = {
            name: self.clean(table.feed).selectExpr(f"{table.id_column} AS id")
            for name, table in STAGING_TABLES.items()
        }
        return summarise_each(
            "table_name", ids_by_table, count_distinct("id").alias("distinct_ids")
        )

    def path(self, feed: str) -> str:
        """Return the path to a feed's current staged data."""
        return f"{self.folder}/{FEED_TO_TABLE[feed]}/{CURRENT_PARTITION}"


def load_staging_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the ten staging tables with clean rows and return their summary counts."""
    feeds = RawFeeds(spark, input_dir)
    staging = Staging(spark, resolve_output_folder(spark, output_dir))

    def stage_feed(feed: str) -> None:
        staging.load(
            feed, feeds.clean(feed) if feed in FEEDS else build_clean_line_source(feeds)
        )

    run_concurrently(spark, [partial(stage_feed, feed) for feed in FEED_TO_TABLE])
    return staging.summary()
