"""Keep orders' merchant references up to date as assignments and merchant versions arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from starloom.cleaning.feeds import CleanFeeds, RawFeeds
from starloom.cleaning.transactions import cast_assignments
from starloom.operators.matching import get_latest_per_key
from starloom.operators.ordering import add_global_row_number, add_group_row_number
from starloom.operators.skew import HotKeys, detect_hot_keys, salted_join
from starloom.operators.versions import join_version_as_of, classify_version_match
from starloom.plans.dimensions import build_member_history
from starloom.plans.lines import get_assigned_orders
from starloom.plans.warehouse import Warehouse
from starloom.sources.batches import AppendTable, UpsertTable
from starloom.sources.files import resolve_output_folder
from starloom.sources.raw import FILE_ORDER, read_raw
from starloom.sources.tables import materialize

_ASSIGNMENT_SCHEMA = """order_id string, merchant_id string, staff_id string, first_file string,
    last_file string, revisions bigint"""
_DELIVERY_SCHEMA = (
    "order_id string, merchant_id string, staff_id string, source_file string"
)


class AssignmentTable:
    """Stores each order's current merchant and staff assignment and its revision count."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = UpsertTable(spark, path, _ASSIGNMENT_SCHEMA, key=["order_id"])
        self._deliveries = AppendTable(spark, f"{path}/deliveries", _DELIVERY_SCHEMA)

    def apply(self, raw: DataFrame) -> None:
        """Upsert assignments from whole files, which may arrive out of order.

        Each order in a new file is recomputed from its full history, so late-arriving files are
        applied in file name order. Processed files are skipped, so replays are idempotent.
        """
        batch_id = self.table.next_batch()
        history = self._deliveries.read(before=batch_id)
        unprocessed_df = raw.join(
            materialize(history.select("source_file").distinct()), "source_file", "anti"
        )
        new_df = self._deliveries.append(_deliveries(unprocessed_df), batch_id).rows
        hot_keys = detect_hot_keys(history.unionByName(new_df), "order_id")
        affected_history = salted_join(
            history, new_df.select("order_id").distinct(), "order_id", hot_left=hot_keys
        )
        self.table.upsert(
            _aggregate_deliveries(affected_history.unionByName(new_df), hot_keys),
            batch_id,
        )

    def complete(self) -> DataFrame:
        """Return the orders whose latest assignment has both a merchant id and a staff id."""
        return self.table.read().dropna(subset=["merchant_id", "staff_id"])


def _deliveries(raw: DataFrame) -> DataFrame:
    """Deduplicate assignments, keeping the last row per order and source file."""
    assignments = cast_assignments(raw).where("order_id IS NOT NULL")
    return get_latest_per_key(assignments, ["order_id", "source_file"], ["row_no"])


def _aggregate_deliveries(history: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Aggregate each order's history into its latest assignment, file range and revision count."""
    assignments = history.withColumn("ids", struct("merchant_id", "staff_id"))
    return (
        add_group_row_number(
            assignments,
            ["order_id"],
            ["source_file"],
            "place",
            previous=["ids"],
            hot=hot_keys,
        )
        .groupBy("order_id")
        .agg(
            expr("max_by(ids, source_file) AS ids"),
            expr("min(source_file) AS first_file"),
            expr("max(source_file) AS last_file"),
            expr("count_if(place > 1 AND ids != previous_ids) AS revisions"),
        )
        .select("*", "ids.*")
    )


def split_by_file(raw: DataFrame, loads: int) -> list[DataFrame]:
    """Split a feed into `loads` batches of whole files with similar file counts, in name order."""
    files = add_global_row_number(
        raw.select("source_file").distinct(), ["source_file"], "place"
    )
    file_count = files.count()
    split_positions = {1 + i * file_count // loads for i in range(1, loads)}
    boundaries = sorted(
        row.source_file
        for row in files.where(col("place").isin(split_positions)).collect()
    )
    file_name = col("source_file")
    return [
        raw.where(
            (file_name >= start) & (lit(True) if end is None else file_name < end)
        )
        for start, end in zip(["", *boundaries], [*boundaries, None])
    ]


def upsert_order_merchants(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Upsert the assignment files in batches, committing each batch separately."""
    assignments = AssignmentTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/order_assignments"
    )
    for batch_df in split_by_file(
        read_raw(spark, input_dir, "raw_order_merchants"), loads
    ):
        assignments.apply(batch_df)
    return assignments.complete()


def orders_to_rekey(feeds: CleanFeeds, old_history: DataFrame) -> DataFrame:
    """Return the order rows whose merchant version differs between `old_history` and the feeds."""
    orders = get_assigned_orders(feeds, "inner")
    order_date = col("transaction_date")
    hot_keys = feeds.hot("order_merchants", "merchant_id")
    for prefix, history in [
        ("old", old_history),
        ("new", build_member_history(feeds, "merchant")),
    ]:
        columns = {
            f"{prefix}_merchant_row_no": "row_no",
            f"{prefix}_from": "effective_from",
        }
        orders = join_version_as_of(
            orders, history, "merchant_id", order_date, columns, hot_keys
        )
    return orders.where("NOT old_merchant_row_no <=> new_merchant_row_no").select(
        *FILE_ORDER,
        "order_id",
        "merchant_id",
        "old_merchant_row_no",
        "new_merchant_row_no",
        classify_version_match("transaction_date", "old_from", "unknown").alias(
            "old_match_kind"
        ),
        classify_version_match("transaction_date", "new_from", "unknown").alias(
            "new_match_kind"
        ),
    )


def find_orders_to_rekey(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Find orders that need rekeying due to merchant versions received since the last load."""
    dim_merchant = Warehouse(spark, output_dir).read("dim_merchant")
    return orders_to_rekey(RawFeeds(spark, input_dir), dim_merchant)
