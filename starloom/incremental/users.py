"""Merge a batch of users into the star schema independently of the other feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from starloom.cleaning.feeds import RawFeeds
from starloom.functions.dates import key_to_date
from starloom.incremental.members import merge_versions
from starloom.incremental.orders import replace_order_rows
from starloom.operators.skew import detect_hot_keys, salted_join
from starloom.plans.facts import lookup_dimension_key
from starloom.plans.schemas import SALES_FACTS
from starloom.plans.warehouse import Warehouse
from starloom.sources.tables import materialize


def merge_user_versions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge a batch of users and orders into `dim_user` and report the changes."""
    feeds = RawFeeds(spark, input_dir)
    return merge_users(
        Warehouse(spark, output_dir), feeds.clean("users"), feeds.clean("orders")
    )


def merge_users(
    warehouse: Warehouse, users: DataFrame, orders: DataFrame | None = None
) -> DataFrame:
    """Merge cleaned user versions, rekey the affected sales facts, and commit them together.

    Later batches must continue the `row_no` sequence. Returns every dimension row with its
    effective date range, surrogate key and merge action ('inserted', 'updated' or 'kept').
    """
    previous_dim = warehouse.read("dim_user", or_empty=True)
    changed_users = merge_versions(warehouse, "user", users, orders)
    for fact_table in filter(warehouse.has, SALES_FACTS):
        _rekey_user_fact(warehouse, fact_table, changed_users)
    warehouse.commit()

    join_key = struct("user_id", "member_kind", "row_no").alias("identity")
    previous_versions = previous_dim.select(
        join_key, expr("user_key AS previous_key"), expr("effective_to AS previous_to")
    )
    comparison = (
        warehouse.read("dim_user")
        .select("*", join_key)
        .join(previous_versions, "identity", "left")
    )
    return comparison.selectExpr(
        "user_id",
        "version_no",
        "member_kind",
        "row_no",
        "effective_from",
        "effective_to",
        "is_current",
        """CASE WHEN previous_key IS NULL THEN 'inserted'
                WHEN effective_to <=> previous_to THEN 'kept'
                ELSE 'updated' END AS merge_action""",
        "user_key",
        "previous_key",
    )


def _rekey_user_fact(
    warehouse: Warehouse, fact_table: str, changed_users: DataFrame
) -> None:
    fact_rows = warehouse.read(fact_table)
    hot_keys = detect_hot_keys(fact_rows, "user_id")
    changed_user_rows = salted_join(
        fact_rows, changed_users, "user_id", hot_left=hot_keys
    )
    affected_rows = changed_user_rows.where(key_to_date() >= col("changed_from"))
    order_ids = materialize(affected_rows.select("order_id").distinct())
    rows = salted_join(fact_rows, order_ids, "order_id").drop(
        "user_key", "user_version"
    )
    replace_order_rows(
        warehouse,
        fact_table,
        order_ids,
        lookup_dimension_key(rows, warehouse.read("dim_user"), "user", hot_keys),
    )
