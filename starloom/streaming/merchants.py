"""Streaming jobs for merchant assignments and merchant versions, which may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from starloom.cleaning.feeds import FEEDS
from starloom.cleaning.transactions import cast_assignments
from starloom.operators.quality import flag_issues, drop_flagged_rows
from starloom.operators.versions import compute_scd2_upserts
from starloom.sources.batches import AppendTable, UpsertTable
from starloom.sources.files import resolve_output_folder
from starloom.sources.raw import FILE_ORDER, stream_raw
from starloom.sources.tables import materialize
from starloom.streaming.runner import run_batches


def stream_latest_order_merchant(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each order's row count and latest assignment, by file order rather than arrival."""
    folder = f"{resolve_output_folder(spark, output_dir)}/streams/latest_order_merchant"
    id_columns = ["merchant_id", "staff_id"]
    latest_df = (
        cast_assignments(stream_raw(spark, input_dir, "raw_order_merchants"))
        .where("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.max(struct(*FILE_ORDER, *id_columns)).alias("last"),
            count("*").alias("rows_seen"),
        )
        .select("order_id", "last.*", "rows_seen")
    )
    output_columns = ["order_id", *FILE_ORDER, *id_columns, "is_issue", "rows_seen"]
    updates_df = flag_issues(latest_df, id_columns).select(output_columns)
    assignments_table = UpsertTable(
        spark, f"{folder}/assignments", updates_df.schema, key=["order_id"]
    )
    run_batches(updates_df, folder, assignments_table.upsert)
    return assignments_table.read()


def stream_merchant_versions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain SCD Type 2 merchant history as versions arrive, including backdated ones.

    Each micro-batch recomputes only the affected merchants' history and upserts only changed rows.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/streams/merchant_versions"
    flagged_df = FEEDS["merchants"].checked(
        stream_raw(spark, input_dir, "raw_merchants")
    )
    issues_table = AppendTable(spark, f"{folder}/issues", flagged_df.schema)
    versions_table = UpsertTable(
        spark,
        f"{folder}/versions",
        """row_no bigint, merchant_id string, name string, creation_date timestamp_ntz,
        version_no int, effective_from date, effective_to date, is_current boolean""",
        key=["row_no"],
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(batch_df)
        issues_table.append(incoming_df.where("is_issue"), batch_id)
        new_df = drop_flagged_rows(incoming_df).select(
            "row_no", "merchant_id", "name", "creation_date"
        )
        existing_df = versions_table.read(
            before=batch_id, matching=new_df.select("merchant_id")
        )
        versions_table.upsert(
            compute_scd2_upserts(existing_df, new_df, "merchant_id"), batch_id
        )

    run_batches(flagged_df, folder, write_batch)
    return versions_table.read().drop("creation_date")
