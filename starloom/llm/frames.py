"""Shared DataFrame helpers for operators, such as preserving input columns and adding row keys."""

from __future__ import annotations

import json
import math
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    from_json,
    lit,
    pmod,
    spark_partition_id,
    struct,
    transform,
    translate,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from starloom.operators.ordering import add_global_row_number
from starloom.sources.tables import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stash_columns(rows: DataFrame, *exclude: str) -> DataFrame:
    """Rename all columns not in `exclude` to avoid name collisions with intermediate columns."""
    names = [
        name if name in exclude else _stashed_column_name(idx)
        for idx, name in enumerate(rows.columns)
    ]
    return rows.toDF(*names)


def restore_columns(
    rows: DataFrame, original_df: DataFrame, /, *added: str, **computed: Column
) -> DataFrame:
    """Undo `stash_columns(original_df)` and add result columns, replacing any of the same name."""
    results = {name: col(name) for name in added} | computed
    columns = []
    for idx, name in enumerate(original_df.columns):
        if name.lower() in results:
            columns.append(results.pop(name.lower()).alias(name.lower()))
        else:
            source = (
                _stashed_column_name(idx)
                if _stashed_column_name(idx) in rows.columns
                else name
            )
            columns.append(col(source).alias(name))
    return rows.select(
        *columns, *(column.alias(name) for name, column in results.items())
    )


def with_unique_key(docs: DataFrame) -> DataFrame:
    """Stash the passthrough columns and add a unique `key` that increases with `doc_id`.

    Unique, non-null integer ids are used directly as keys. Otherwise the key is a row number, with
    null ids last and ties broken by a content hash, so duplicate rows also get distinct keys.
    """
    rows = stash_columns(docs, "doc_id", "text")
    if isinstance(rows.schema["doc_id"].dataType, IntegralType):
        if rows.agg(count("*") == count_distinct("doc_id")).first()[0]:
            return rows.withColumn("key", col("doc_id").cast("long"))
    # The partition id spreads identical rows across sort tasks and is stable across task retries.
    salted_df = rows.withColumn("origin", spark_partition_id())
    content_hash = xxhash64(struct(*rows.columns).cast("string"))
    sort_keys = [asc_nulls_last("doc_id"), content_hash, "origin"]
    return add_global_row_number(salted_df, sort_keys, "key").drop("origin")


def materialise(rows: DataFrame) -> DataFrame:
    """Stage `rows` in the shared directory and let Spark clean up the upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def no_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a join side that grows with the corpus is never broadcast.

    A test run on a small corpus then has the same query plan and cost per byte as a large run.
    """
    return rows.hint("merge")


def partition_by_size(
    rows: DataFrame, row_size: Column, size_limit: int
) -> tuple[Column, int]:
    """Return a hash partition id expression and partition count that bound partition size.

    Rows must be distinct. Each partition totals at most `size_limit`, excluding its largest row.
    """
    partition_count = 1
    while True:
        partition_id = pmod(xxhash64(*rows.columns), lit(partition_count))
        sizes_df = rows.groupBy(partition_id).agg(
            (F.sum(row_size) - F.max(row_size)).alias("load")
        )
        largest_size = sizes_df.agg(F.max("load")).first()[0] or 0
        if largest_size <= size_limit:
            return partition_id, partition_count
        partition_count = math.ceil(partition_count * largest_size / size_limit)


def nested_literal(value, data_type: str) -> Column:
    """Build a large nested literal as JSON the optimiser parses once, not a node per element."""
    return from_json(lit(json.dumps(value)), data_type)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` reads it in a loop."""
    return transform(array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _stashed_column_name(idx: int) -> str:
    return f"_given_{idx}"
