"""Relational constraint checks that count violations instead of aborting a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, length

from starloom.cleaning.feeds import FEEDS, RawFeeds
from starloom.operators.matching import union_all
from starloom.operators.quality import count_violations, count_uniqueness_violations
from starloom.plans.dimensions import CALENDAR_END, CALENDAR_START
from starloom.plans.lines import build_clean_line_source
from starloom.plans.schemas import (
    DIMENSIONS,
    LENGTH_LIMITS,
    NATURAL_KEYS,
    SALES_FACTS,
    STAGING_TABLES,
    UNIQUE_KEYS,
    key_column,
)
from starloom.plans.staging import Staging
from starloom.plans.warehouse import check_referential_integrity, get_or_load_warehouse


def staging_constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count the staged rows that violate each length limit and uniqueness constraint.

    `folder` contains stored staging tables, or raw feeds whose clean rows are checked before loading.
    """
    staging = Staging(spark, folder)
    feeds = RawFeeds(spark, folder)
    has_staging_tables = any(
        staging.has(table.feed) for table in STAGING_TABLES.values()
    )
    violation_dfs = []
    for table_name, table in STAGING_TABLES.items():
        if has_staging_tables:
            df = staging.clean(table.feed)
        else:
            df = (
                feeds.clean(table.feed)
                if table.feed in FEEDS
                else build_clean_line_source(feeds)
            )
        if limits := LENGTH_LIMITS.get(table_name):
            length_conditions = {
                (c, "length"): length(c) > limit for c, limit in limits.items()
            }
            violation_dfs.append(
                _with_table_name(table_name, count_violations(df, length_conditions))
            )
        if unique_key := UNIQUE_KEYS.get(table_name):
            violation_dfs.append(
                _with_table_name(
                    table_name, count_uniqueness_violations(df, unique_key)
                )
            )
    return union_all(violation_dfs)


def star_constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate keys, null amounts and orphan foreign keys in the star schema.

    `folder` contains a stored warehouse, or raw feeds to use for a trial load.
    """
    warehouse = get_or_load_warehouse(spark, folder)
    violation_dfs = [
        _with_table_name(
            table, count_uniqueness_violations(warehouse.read(table), unique_key)
        )
        for table in DIMENSIONS
        for unique_key in ([key_column(table)], NATURAL_KEYS[table])
    ]
    in_calendar = expr(
        f"date_key BETWEEN {CALENDAR_START:%Y%m%d} AND {CALENDAR_END:%Y%m%d}"
    )
    for fact, amount_col in SALES_FACTS.items():
        fact_df, orphan_conditions = check_referential_integrity(warehouse.star(), fact)
        violation_conditions = {
            (key, "reference"): condition
            for key, condition in orphan_conditions.items()
        }
        violation_conditions |= {
            ("date_key", "reference"): ~in_calendar,
            (amount_col, "not_null"): isnull(amount_col),
        }
        violation_dfs.append(
            _with_table_name(fact, count_violations(fact_df, violation_conditions))
        )
        violation_dfs.append(
            _with_table_name(
                fact,
                count_uniqueness_violations(warehouse.read(fact), [key_column(fact)]),
            )
        )
    return union_all(violation_dfs)


def _with_table_name(table_name: str, violations_df: DataFrame) -> DataFrame:
    return violations_df.selectExpr(f"'{table_name}' AS table_name", "*")
