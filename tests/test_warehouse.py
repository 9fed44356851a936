"""Tests for the warehouse refresh, the tables it writes, and the reports that read them."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import col
from starloom.plans.journal import Journal, StageRecord
from starloom.plans.staging import Staging
from starloom.reports.ad_hoc import query_warehouse
from starloom.sources.tables import rebalance_by_month, write_partitioned_by_month
from tests.support import assert_rows_equal, to_multiset

STAR_REPORTS = [
    "sales_star_extract",
    "refresh_dashboard_measures",
    "campaign_performance",
    "merchant_scorecard",
    "user_segment_revenue",
    "revenue_as_was_and_as_is",
    "revenue_reconciliation",
    "star_constraint_check",
]


def test_journal_discards_previous_records_when_not_resuming(spark, tmp_path):
    journal = Journal(spark, str(tmp_path), resume=False)
    journal.record("dim_date", StageRecord(journal.start_run("input"), 5, 0))
    assert Journal(spark, str(tmp_path)).finished() == {
        "dim_date": StageRecord(1, 5, 0)
    }
    assert Journal(spark, str(tmp_path)).start_run("input") == 2
    assert Journal(spark, str(tmp_path), resume=False).start_run("input") == 1
    assert Journal(spark, str(tmp_path)).finished() == {}


def test_failed_staging_load_preserves_existing_data(spark, tmp_path):
    staging = Staging(spark, str(tmp_path))
    delays_df = spark.range(3).selectExpr(
        "string(id) AS order_id", "id AS delay_in_days"
    )
    staging.load("order_delays", delays_df)
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        staging.load(
            "order_delays",
            delays_df.withColumn("delay_in_days", 6 / col("delay_in_days")),
        )
    with pytest.raises(ValueError, match="delay_in_days"):
        staging.load("order_delays", delays_df.select("order_id"))
    assert_rows_equal(staging.clean("order_delays"), [("0", 0), ("1", 1), ("2", 2)])
    staging.load("order_delays", delays_df.limit(0))
    assert_rows_equal(staging.clean("order_delays"), [])


def test_task_retry_does_not_duplicate_rows_counts_or_keys(spark, tmp_path):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a fault made up for the test")

    df = spark.range(0, 300, 1, 3).selectExpr(
        "id", "int(20220101 + id % 3 * 100) AS date_key"
    )
    rebalanced_df = rebalance_by_month(df.mapInArrow(fail_once, df.schema), "key")
    write_result = write_partitioned_by_month(rebalanced_df, str(tmp_path / "t"))
    output_table = write_result.rows.toArrow()
    assert (
        write_result.row_count
        == output_table.num_rows
        == len(to_multiset(output_table, "key"))
        == 300
    )
