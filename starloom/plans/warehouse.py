"""The stored star schema, and the jobs that load its tables from raw feeds."""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull, lit

from starloom.cleaning.feeds import CleanFeeds, RawFeeds
from starloom.concurrency import run_concurrently
from starloom.functions.dates import key_to_month
from starloom.operators.matching import union_all
from starloom.operators.portions import PARTITION_COLUMN
from starloom.operators.quality import conform_to_schema
from starloom.operators.skew import fits_broadcast, detect_hot_keys, salted_join
from starloom.plans import dimensions, facts
from starloom.plans.dimensions import VERSIONED_FEEDS, build_member_history
from starloom.plans.lines import build_clean_line_source, get_sold_lines
from starloom.plans.schemas import (
    DIMENSIONS,
    FACT_DEPENDENCIES,
    FACTS,
    STAR_TABLES,
    key_column,
)
from starloom.sources.files import (
    write_text_atomically,
    list_names,
    resolve_output_folder,
    read_text,
    allocate_scratch_folder,
)
from starloom.sources.tables import (
    MONTH_COLUMN,
    WriteResult,
    rebalance_by_month,
    materialize,
    with_row_keys,
    write_partitioned_by_month,
    write_table,
)


class Warehouse:
    """A snapshot of the dimensions and facts under an output folder, opened at the latest commit.

    Data is never overwritten: each write goes to a new `<table>/load=<name>` folder, with facts
    partitioned by month. A commit writes a small manifest listing every table's folders.
    Uncommitted writes are visible only to this instance, so readers never see a partial load.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.output_dir = resolve_output_folder(spark, output_dir)
        commits = [
            name
            for name in list_names(spark, self.path("commits"))
            if name[0].isdigit()
        ]
        self._commit_number = int(commits[-1].removesuffix(".json")) if commits else 0
        self._committed = (
            json.loads(read_text(spark, self._commit_file())) if commits else {}
        )
        self._folders: dict[str, list[str]] = dict(self._committed)

    def path(self, table: str) -> str:
        """Return the base path for all loads of a table."""
        return f"{self.output_dir}/warehouse/{table}"

    def has(self, table: str) -> bool:
        """Return whether a table has been loaded."""
        return table in self._folders

    def folders(self, table: str) -> list[str]:
        """Return a table's active data folders; any others under its base path are ignored."""
        return [
            f"{self.path(table)}/{folder}" for folder in self._folders.get(table, [])
        ]

    def read(self, table: str, or_empty: bool = False) -> DataFrame:
        """Read a stored table. Facts include `month_key`, which supports partition pruning."""
        if not (or_empty or self.has(table)):
            raise FileNotFoundError(
                f"{self.output_dir} has no completely loaded {table}"
            )
        schema = (
            DIMENSIONS.get(table)
            or f"{key_column(table)} long, {FACTS[table]}, {MONTH_COLUMN} int"
        )
        if not self.folders(table):
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(f"{schema}, load string")
        return reader.load(
            self.folders(table), "parquet", basePath=self.path(table)
        ).drop("load")

    def commit(self) -> None:
        """Atomically publish all pending writes, failing if a concurrent writer committed first."""
        if self._folders != self._committed:
            if (
                Warehouse(self.spark, self.output_dir)._commit_number
                != self._commit_number
            ):
                raise FileExistsError(
                    f"{self.output_dir} has changed since this load began"
                )
            self._commit_number += 1
            write_text_atomically(
                self.spark, self._commit_file(), json.dumps(self._folders)
            )
            self._committed = dict(self._folders)

    def largest_key(self, table: str) -> int:
        """Return a table's maximum surrogate key, or 0 if the table is empty or missing."""
        return (
            self.read(table, or_empty=True).agg(F.max(key_column(table))).first()[0]
            or 0
        )

    def star(self) -> dict[str, DataFrame]:
        """Return the six dimensions, the line fact and the order fact, keyed by table name."""
        return {table: self.read(table) for table in STAR_TABLES}

    def replace(
        self, table: str, df: DataFrame, load: str | None = None
    ) -> WriteResult:
        """Replace a table's contents. Fact rows are assigned unique keys with no extra shuffle."""
        if table in DIMENSIONS:
            conformed = conform_to_schema(df, DIMENSIONS[table])
        else:
            conformed = with_row_keys(
                _partition_fact_by_month(df, FACTS[table]), key_column(table)
            )
        return self._add_load(table, conformed, kept=[], load=load)

    def replace_months(
        self,
        fact: str,
        df: DataFrame,
        months: Collection[int],
        retained_df: DataFrame | None = None,
    ) -> None:
        """Replace the given month partitions with `df`, preserving any keys its rows already have.

        `retained_df` holds existing rows to carry over from those months. They are already
        partitioned by month, so they are copied without a shuffle.
        """
        key = key_column(fact)
        partition_suffixes = tuple(f"/{MONTH_COLUMN}={month}" for month in months)
        aligned = union_all([self.read(fact).limit(0), df])
        partitioned = _partition_fact_by_month(aligned, f"{key} long, {FACTS[fact]}")
        keyed = with_row_keys(partitioned, key, above=self.largest_key(fact))
        retained_folders = [
            folder
            for folder in self._folders[fact]
            if not folder.endswith(partition_suffixes)
        ]
        self._add_load(
            fact,
            keyed if retained_df is None else keyed.unionByName(retained_df),
            retained_folders,
        )

    def append(self, dimension: str, members: DataFrame) -> None:
        """Append members to a dimension, filling missing attributes with null."""
        aligned = union_all([self.read(dimension).limit(0), members])
        conformed = conform_to_schema(aligned, DIMENSIONS[dimension])
        self._add_load(dimension, conformed, kept=self._folders[dimension])

    def adopt(self, table: str, load: str) -> None:
        """Point a table at a load that an earlier run completed but didn't commit."""
        self._folders[table] = self._folders_of(table, load)

    def load_through(self, table: str, feeds: CleanFeeds) -> DataFrame:
        """Load and commit a table and its upstream dependencies, then return its rows.

        Rebuilding a dimension reassigns its surrogate keys, so dependent stored facts are reloaded.
        """
        required_tables = _collect_dependencies(table)
        for fact in filter(self.has, FACTS):
            if required_tables & _collect_dependencies(fact):
                required_tables |= _collect_dependencies(fact)

        def load_table(
            name: str, line_source: DataFrame | None = None
        ) -> DataFrame | None:
            if name == "dim_product":
                needs_line_fact = "fact_line_item" in required_tables
                line_source = (
                    materialize(build_clean_line_source(feeds))
                    if needs_line_fact
                    else get_sold_lines(feeds)
                )
            self.replace(name, self.build(name, feeds, line_source))
            return line_source

        required_dims = [name for name in DIMENSIONS if name in required_tables]
        sources = dict(
            zip(
                required_dims,
                run_concurrently(
                    self.spark, [partial(load_table, name) for name in required_dims]
                ),
            )
        )
        for fact in FACTS:
            if fact in required_tables:
                load_table(fact, sources["dim_product"])
        self.commit()
        internal_columns = (
            [key_column(table), MONTH_COLUMN] if table in FACTS else ["creation_date"]
        )
        return self.read(table).drop(*internal_columns)

    def build(
        self, table: str, feeds: CleanFeeds, line_source: DataFrame | None = None
    ) -> DataFrame:
        """Build a table from the feeds and its stored upstream tables.

        The product dimension and the line fact require the clean order lines in `line_source`.
        """
        match table:
            case "dim_date":
                return dimensions.build_date_dimension(self.spark)
            case "dim_campaign":
                return dimensions.build_campaign_dimension(feeds.clean("campaigns"))
            case "dim_product":
                return dimensions.build_product_dimension(
                    feeds.clean("products"), line_source
                )
            case "dim_user":
                history = materialize(build_member_history(feeds, "user"))
                return dimensions.build_user_dimension(history, feeds.clean("orders"))
            case "dim_merchant" | "dim_staff":
                member = table.removeprefix("dim_")
                return dimensions.build_scd2_dimension(
                    build_member_history(feeds, member), member
                )
            case "fact_line_item":
                versioned_dims = {
                    member: self.read(f"dim_{member}") for member in VERSIONED_FEEDS
                }
                return facts.build_line_fact(
                    line_source, versioned_dims, self.read("dim_product")
                )
            case "fact_orders":
                lines = self.read("fact_line_item")
                hot_keys = detect_hot_keys(lines, "order_id")
                return facts.build_order_fact(
                    lines, feeds, self.read("dim_campaign"), hot_keys
                )
            case "fact_campaigns":
                return facts.build_campaign_fact(self.read("fact_orders"))
        raise ValueError(f"the warehouse has no table {table!r}")

    def write(self, table: str, df: DataFrame, path: str) -> WriteResult:
        """Write a table's prepared rows to `path`, partitioning facts by month."""
        return (
            write_table(df, path)
            if table in DIMENSIONS
            else write_partitioned_by_month(df, path)
        )

    def _add_load(
        self, table: str, df: DataFrame, kept: list[str], load: str | None = None
    ) -> WriteResult:
        load = load or uuid.uuid4().hex
        result = self.write(table, df, f"{self.path(table)}/load={load}")
        self._folders[table] = [*kept, *self._folders_of(table, load)]
        return result

    def _folders_of(self, table: str, load: str) -> list[str]:
        if table in DIMENSIONS:
            return [f"load={load}"]
        names = list_names(self.spark, f"{self.path(table)}/load={load}")
        return [
            f"load={load}/{name}"
            for name in names
            if name.startswith(f"{MONTH_COLUMN}=")
        ]

    def _commit_file(self) -> str:
        return f"{self.path('commits')}/{self._commit_number:09d}.json"


def get_or_load_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Open the warehouse stored in `folder`, or load a temporary one from its raw feeds."""
    warehouse = Warehouse(spark, folder)
    if not warehouse.has("fact_line_item"):
        warehouse = Warehouse(spark, allocate_scratch_folder(spark))
        warehouse.load_through("fact_orders", RawFeeds(spark, folder))
    return warehouse


def check_referential_integrity(
    tables: Mapping[str, DataFrame], fact: str
) -> tuple[DataFrame, dict[str, Column]]:
    """Return a fact's rows and, for each foreign key, a condition that identifies orphaned rows.

    If a dimension is too large to broadcast, the fact's distinct keys are anti-joined against it
    and only the orphaned keys are joined back. A fact with no violations is thus never shuffled.

    Date keys aren't checked: a mistyped year is loaded even if it is outside the date dimension.
    """
    df, orphan_conditions = tables[fact], {}
    for table in DIMENSIONS:
        key = key_column(table)
        if table == "dim_date" or key not in tables[fact].columns:
            continue
        keys = tables[table].select(key).distinct()
        match_flag = f"met_{key}"
        if fits_broadcast(keys):
            orphan_conditions[key] = isnull(match_flag)
        else:
            keys = materialize(
                tables[fact].select(key).distinct().join(keys, key, "anti")
            )
            if keys.isEmpty():
                orphan_conditions[key] = lit(False)
                continue
            orphan_conditions[key] = isnull(key) | isnotnull(match_flag)
        flagged_keys = keys.withColumn(match_flag, lit(True))
        df = salted_join(
            df, flagged_keys, key, "left", detect_hot_keys(tables[fact], key)
        )
    return df, orphan_conditions


def resolve_order_natural_keys(warehouse: Warehouse) -> DataFrame:
    """Return the stored order fact with surrogate keys resolved to natural keys (id and version).

    The fact also stores denormalized ids and versions. Their distinct values are checked against
    each dimension, and the full fact is joined to that dimension only if there is a mismatch.
    """
    orders = stored = warehouse.read("fact_orders")
    for member in (*VERSIONED_FEEDS, "campaign"):
        key, natural_key = f"{member}_key", [f"{member}_id", f"{member}_version"]
        dimension = warehouse.read(f"dim_{member}").withColumnRenamed(
            "version_no", natural_key[1]
        )
        dimension = dimension.select(
            key, *(name for name in natural_key if name in dimension.columns)
        )
        fact_keys = stored.select(dimension.columns).distinct()
        if fact_keys.join(dimension, dimension.columns, "anti").count():
            orders = salted_join(
                orders.drop(*natural_key),
                dimension,
                key,
                "left",
                detect_hot_keys(stored, key),
            )
    return orders.select(
        *(c for c in stored.columns if c == "date_key" or not c.endswith("_key"))
    )


def _partition_fact_by_month(df: DataFrame, schema: str) -> DataFrame:
    """Conform a fact to its schema and rebalance by month, unless already partitioned by month."""
    conformed = conform_to_schema(df, schema)
    if PARTITION_COLUMN in df.columns:
        return conformed.withColumn(MONTH_COLUMN, key_to_month())
    return rebalance_by_month(conformed)


def _collect_dependencies(table: str) -> set[str]:
    return {table}.union(*map(_collect_dependencies, FACT_DEPENDENCIES.get(table, [])))


def build_dim_date(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the date dimension for 1970 to 2030. It doesn't depend on any feed."""
    return Warehouse(spark, output_dir).load_through(
        "dim_date", RawFeeds(spark, input_dir)
    )


def build_dim_campaign(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the campaign dimension, with reserved members for "unknown" and "no campaign"."""
    return Warehouse(spark, output_dir).load_through(
        "dim_campaign", RawFeeds(spark, input_dir)
    )


def build_dim_product(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the product dimension, with placeholders for sold products missing from the catalog."""
    return Warehouse(spark, output_dir).load_through(
        "dim_product", RawFeeds(spark, input_dir)
    )


def build_dim_user(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the SCD2 user dimension, with placeholders for users that appear only in orders."""
    return Warehouse(spark, output_dir).load_through(
        "dim_user", RawFeeds(spark, input_dir)
    )


def build_dim_merchant(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the SCD2 merchant dimension, with an effective date range for each version."""
    return Warehouse(spark, output_dir).load_through(
        "dim_merchant", RawFeeds(spark, input_dir)
    )


def build_dim_staff(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the SCD2 staff dimension, with an effective date range for each version."""
    return Warehouse(spark, output_dir).load_through(
        "dim_staff", RawFeeds(spark, input_dir)
    )


def load_fact_line_item(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the line fact, with each line's product key and its SCD2 keys as of the order date."""
    return Warehouse(spark, output_dir).load_through(
        "fact_line_item", RawFeeds(spark, input_dir)
    )


def load_fact_orders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the order fact, rolled up from the line fact, with delay, campaign and discount."""
    return Warehouse(spark, output_dir).load_through(
        "fact_orders", RawFeeds(spark, input_dir)
    )


def load_fact_campaigns(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the daily campaign fact: offered and availed orders, sales and discount cost."""
    return Warehouse(spark, output_dir).load_through(
        "fact_campaigns", RawFeeds(spark, input_dir)
    )
