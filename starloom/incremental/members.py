"""Merge incoming members into dimensions, preserving the surrogate keys that facts reference."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull

from starloom.operators.matching import union_all
from starloom.operators.ordering import add_surrogate_keys
from starloom.operators.quality import conform_to_schema
from starloom.operators.skew import salted_join
from starloom.operators.versions import HISTORY_COLUMNS, compute_scd2_upserts
from starloom.plans.dimensions import (
    add_user_attributes,
    infer_late_arriving_users,
    build_unknown_member,
)
from starloom.plans.schemas import DIMENSIONS, NATURAL_KEYS, key_column
from starloom.plans.warehouse import Warehouse
from starloom.sources.tables import materialize


def merge_versions(
    warehouse: Warehouse,
    entity: str,
    versions: DataFrame,
    orders: DataFrame | None = None,
) -> DataFrame:
    """Merge clean user, merchant or staff versions, new or backdated, into their SCD2 dimension.

    History is recomputed only for incoming members. Versions are identified by `row_no`, so
    reloading one is a no-op. Users in the clean `orders` that are missing from the dimension get a
    placeholder, which is removed once a real version arrives. Returns each member that has a new
    version, with `changed_from`, the date from which its sales may need rekeying.
    """
    table = f"dim_{entity}"
    id_column = f"{entity}_id"
    key = f"{entity}_key"
    existing_df = warehouse.read(table, or_empty=True)
    source_columns = [
        column
        for column in existing_df.columns
        if column not in (key, *HISTORY_COLUMNS)
    ]
    versions = materialize(
        (add_user_attributes(versions) if entity == "user" else versions).select(
            source_columns
        )
    )
    members = existing_df.where(col(key) > 0)
    affected_df = salted_join(members, versions.select(id_column).distinct(), id_column)
    changes = [
        compute_scd2_upserts(
            affected_df.where("row_no IS NOT NULL"), versions, id_column
        )
    ]
    if orders is not None:
        changes.append(
            infer_late_arriving_users(orders, union_all([members, versions]))
        )
    if not warehouse.has(table):
        changes.append(build_unknown_member(warehouse.spark, entity))
    changes = materialize(union_all(changes))

    if not changes.isEmpty():
        stale_keys = (
            union_all([changes, affected_df.where("row_no IS NULL")])
            .select(key)
            .dropna()
        )
        upserts = _assign_surrogate_keys(warehouse, table, changes)
        warehouse.replace(
            table,
            union_all(
                [existing_df.join(materialize(stale_keys), key, "anti"), upserts]
            ),
        )
    # Sales that predate a member's first version also reference that version.
    start_date = expr("if(version_no = 1, DATE '0001-01-01', effective_from)")
    new_versions = changes.where(isnull(key) & isnotnull("row_no"))
    return materialize(
        new_versions.groupBy(id_column).agg(F.min(start_date).alias("changed_from"))
    )


def merge_members(warehouse: Warehouse, table: str, members: DataFrame) -> DataFrame:
    """Sync an SCD1 dimension to exactly `members`, preserving existing surrogate keys.

    Returns the inserted, deleted and updated rows.
    """
    key = key_column(table)
    natural_key = NATURAL_KEYS[table]
    existing_df = warehouse.read(table)
    joined_df = members.drop(key).join(
        existing_df.select(key, *natural_key), natural_key, "left"
    )
    members = materialize(conform_to_schema(joined_df, DIMENSIONS[table]))
    changes = materialize(
        existing_df.union(members)
        .groupBy(*existing_df.columns)
        .count()
        .where("count = 1")
    )
    if not changes.isEmpty():
        warehouse.replace(table, _assign_surrogate_keys(warehouse, table, members))
    return changes


def _assign_surrogate_keys(
    warehouse: Warehouse, table: str, members: DataFrame
) -> DataFrame:
    key = key_column(table)
    new_members = members.where(isnull(key)).drop(key)
    keyed_df = add_surrogate_keys(
        new_members, NATURAL_KEYS[table], key, above=warehouse.largest_key(table)
    )
    return members.where(isnotnull(key)).unionByName(keyed_df)
