"""Append-only and upsert tables, written incrementally in numbered batches.

Each batch is a Parquet directory that is committed once Spark writes its `_SUCCESS` marker.
Rewriting a batch overwrites it, so a load that computes batch n from the table state *before* n is
idempotent: it can be replayed after any failure without losing or duplicating rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from starloom.operators.matching import get_latest_per_key
from starloom.operators.skew import salted_join
from starloom.sources.files import exists, list_names
from starloom.sources.tables import WriteResult, write_table

BATCH_COLUMN = "batch"
_TOMBSTONE_COLUMN = "is_removed"


class AppendTable:
    """An append-only table partitioned by batch id."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def next_batch(self) -> int:
        """Return the id following the last committed batch, or 0 if there is none."""
        return max(self.batches(), default=-1) + 1

    def append(
        self, df: DataFrame, batch_id: int, is_issue: Column | None = None
    ) -> WriteResult:
        """Write `df` as the given batch."""
        projected = df.selectExpr(*self.schema.names)
        return write_table(projected, self._folder(batch_id), is_issue=is_issue)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with an id less than `before`."""
        return self.read_batches(self.batches(before)).drop(BATCH_COLUMN)

    def batches(self, before: int | None = None, after: int = -1) -> list[int]:
        """List committed batch ids strictly between `after` and `before`, in ascending order."""
        names = list_names(self.spark, self.path)
        batch_ids = sorted(
            int(name.split("=")[1])
            for name in names
            if name.startswith(BATCH_COLUMN + "=")
        )
        ids_in_range = [
            n for n in batch_ids if n > after and (before is None or n < before)
        ]
        return [
            n for n in ids_in_range if exists(self.spark, f"{self._folder(n)}/_SUCCESS")
        ]

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the batch partition column."""
        schema = StructType(list(self.schema)).add(BATCH_COLUMN, "long")
        if not batch_ids:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, batch_ids))

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_COLUMN}={batch_id}"


class UpsertTable:
    """A merge-on-read table with one row per key, supporting batch inserts, updates and deletes.

    Order and user ids are uniformly distributed, so with copy-on-write even a small batch would
    rewrite every file. Instead, each batch stores only its changed rows, and reads select the
    latest row per key. Every `compact_every` batches, the changes are compacted into a snapshot
    that subsequent reads start from.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        compact_every: int = 32,
    ):
        data_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        storage_schema = StructType(list(data_schema)).add(_TOMBSTONE_COLUMN, "boolean")
        self.key = list(key)
        self.compact_every = compact_every
        self._changes = AppendTable(spark, f"{path}/changes", storage_schema)
        self._snapshots = AppendTable(spark, f"{path}/snapshots", storage_schema)

    def next_batch(self) -> int:
        """Return the id following the last committed batch, or 0 if there is none."""
        return self._changes.next_batch()

    def upsert(
        self, df: DataFrame, batch_id: int, removed: DataFrame | None = None
    ) -> None:
        """Upsert `df` by key and write tombstones for the existing rows in `removed`."""
        changes = df.withColumn(_TOMBSTONE_COLUMN, lit(False))
        if removed is not None:
            changes = changes.unionByName(
                removed.withColumn(_TOMBSTONE_COLUMN, lit(True))
            )
        self._changes.append(changes, batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            self._snapshots.append(
                self._newest(batch_id + 1, snapshot_before=batch_id), batch_id
            )

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table state, or the state prior to batch `before`.

        If `matching` is given, the table is semi-joined to it on all of its columns, which must
        be immutable for a given key. Only the matching rows are shuffled.
        """
        return self._newest(before, before, matching).drop(_TOMBSTONE_COLUMN)

    def _newest(
        self,
        before: int | None,
        snapshot_before: int | None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        snapshot_ids = self._snapshots.batches(snapshot_before)[-1:]
        change_batch_ids = self._changes.batches(
            before, after=max(snapshot_ids, default=-1)
        )
        df = self._changes.read_batches(change_batch_ids)
        if snapshot_ids:
            df = df.unionByName(self._snapshots.read_batches(snapshot_ids))
        if matching is not None:
            df = salted_join(df, matching.distinct(), matching.columns).select(
                df.columns
            )
        if len(snapshot_ids + change_batch_ids) > 1:
            df = get_latest_per_key(df, self.key, [BATCH_COLUMN])
        return df.where(f"NOT {_TOMBSTONE_COLUMN}").drop(BATCH_COLUMN)
