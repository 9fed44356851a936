"""Recovery drills that inject write failures into a refresh of real data and report the outcome.

Each drill uses a new directory, never a live warehouse. Its runs share no state other than what
earlier runs persisted there.
"""

from __future__ import annotations

import logging

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
    when,
)

from starloom.cleaning.feeds import RawFeeds
from starloom.operators.matching import union_all
from starloom.plans.refresh import Refresh, star_totals, table_totals
from starloom.plans.schemas import STAR_TABLES
from starloom.plans.warehouse import Warehouse
from starloom.sources.files import resolve_output_folder
from starloom.sources.tables import WriteResult, materialize

log = logging.getLogger(__name__)

_INJECTED_FAULT_MESSAGE = "a fault planted by the drill"


class InjectedFailure(Exception):
    """Raised to abort a run during a recovery drill."""


class FaultInjectingWarehouse(Warehouse):
    """Warehouse that fails one table's write tasks after their first row, while files are open."""

    def __init__(self, spark: SparkSession, output_dir: str, failing_table: str):
        super().__init__(spark, output_dir)
        self._failing_table = failing_table

    def write(self, table: str, df: DataFrame, path: str) -> WriteResult:
        if table != self._failing_table:
            return super().write(table, df, path)
        first_row_id = shiftleft(spark_partition_id().cast("long"), 33)
        assert_first_row = isnull(
            assert_true(
                monotonically_increasing_id() == first_row_id, _INJECTED_FAULT_MESSAGE
            )
        )
        try:
            super().write(table, df.where(assert_first_row), path)
        except SparkRuntimeException as exc:
            if _INJECTED_FAULT_MESSAGE not in str(exc):
                raise
        raise InjectedFailure(f"stopped while writing {table}")


def warehouse_resume_after_stop(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fail a refresh during the line fact write, resume it, and report the outcome per table.

    The result contains each table's row count, total amount and the run that completed it.
    """
    output_dir = resolve_output_folder(spark)
    _run_until_failure(
        RawFeeds(spark, input_dir), output_dir, "fact_line_item", resume=False
    )
    warehouse = Warehouse(spark, output_dir)
    stage_records = Refresh(RawFeeds(spark, input_dir), warehouse, convert=False).run(
        resume=True
    )
    run_exprs = [
        when(col("table_name") == table, stage_records[table].run)
        for table in STAR_TABLES
    ]
    return table_totals(warehouse.star()).withColumn(
        "completed_in_run", coalesce(*run_exprs)
    )


def run_recovery_drill(initial_feeds: RawFeeds, updated_feeds: RawFeeds) -> DataFrame:
    """Return the totals visible to readers after each of four runs, where runs 2 and 3 fail.

    Run 1 loads `initial_feeds`. The refresh from `updated_feeds` fails writing the user dimension,
    resumes and fails writing the order fact, then resumes again and completes. It reuses the
    cleaned and staged rows of feeds whose files haven't changed since run 1.
    """
    spark = initial_feeds.spark
    output_dir = resolve_output_folder(initial_feeds.spark)
    snapshots = []

    def snapshot_totals() -> None:
        totals_df = star_totals(Warehouse(spark, output_dir).star())
        snapshots.append(
            materialize(
                totals_df.select(lit(len(snapshots) + 1).alias("after_run"), "*")
            )
        )

    Refresh(
        initial_feeds, Warehouse(spark, output_dir), convert=False, reuse=True
    ).run()
    snapshot_totals()
    _run_until_failure(updated_feeds, output_dir, "dim_user", resume=False, reuse=True)
    snapshot_totals()
    _run_until_failure(updated_feeds, output_dir, "fact_orders", resume=True)
    snapshot_totals()
    Refresh(updated_feeds, Warehouse(spark, output_dir), convert=False).run(resume=True)
    snapshot_totals()
    return union_all(snapshots)


def _run_until_failure(
    feeds: RawFeeds,
    output_dir: str,
    failing_table: str,
    resume: bool,
    reuse: bool = False,
) -> None:
    warehouse = FaultInjectingWarehouse(feeds.spark, output_dir, failing_table)
    try:
        Refresh(feeds, warehouse, convert=False, reuse=reuse).run(resume)
    except InjectedFailure as exc:
        log.warning("the refresh of %s failed: %s", output_dir, exc)
