"""Bulk loads into a relational database over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, md5, struct, to_json
from pyspark.sql.types import StringType, StructType

from starloom.sources.files import (
    is_single_process,
    qualify_path,
    allocate_scratch_folder,
)

# Spark config prefix for the reporting database's `url`, `user` and `password`.
SETTINGS_PREFIX = "spark.starloom.jdbc."

# Placeholder for the JDBC dialect's unbounded text type.
UNBOUNDED_TEXT_TYPE = "TEXT"


@dataclass(frozen=True)
class TableLoad:
    """A target table's SQL column types and new `rows`; `identity` is the deduplication key."""

    table: str
    columns: Mapping[str, str]
    rows: DataFrame
    identity: Sequence[str]
    primary_key: str | None = None


@dataclass(frozen=True)
class Database:
    """A JDBC database. `max_connections` prevents a large cluster from overloading the server."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 16

    def replace(self, *loads: TableLoad) -> None:
        """Create any missing target tables, then atomically replace the rows of all targets.

        Executors write to staging tables in parallel, and a single transaction copies the rows to
        the targets, so a failure leaves the existing data intact. A task retried after committing
        inserts duplicates, so rows are deduplicated by `identity`, keeping the earliest sent.
        """
        spark = loads[0].rows.sparkSession
        with ExitStack() as cleanup:
            statements = []
            for load in loads:
                staging_table, column_types = self._fill_load_table(
                    load, cleanup
                ), self._typed(load)
                statements += [
                    f"DELETE FROM {load.table}",
                    f"""INSERT INTO {load.table} ({_quote_columns(column_types)})
                        SELECT {_restore_nulls_sql(column_types)} FROM {staging_table} own WHERE NOT EXISTS (
                            SELECT 1 FROM {staging_table} twin WHERE twin."sent_at" < own."sent_at"
                            AND twin."row_identity" = own."row_identity")""",
                ]
            self._run(spark, *statements)

    def read(
        self, spark: SparkSession, table: str, partition_columns: Sequence[str]
    ) -> DataFrame:
        """Read a table in parallel, partitioning rows by the modular sum of integer columns."""
        num_partitions = min(
            self.max_connections, spark.sparkContext.defaultParallelism
        )
        mod_sum = " + ".join(
            f'MOD(COALESCE("{column}", 0), {num_partitions})'
            for column in partition_columns
        )
        predicates = [
            f"ABS(MOD({mod_sum}, {num_partitions})) = {index}"
            for index in range(num_partitions)
        ]
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=dict(self.properties)
        )

    def _fill_load_table(self, load: TableLoad, cleanup: ExitStack) -> str:
        spark = load.rows.sparkSession
        column_types = self._typed(load)
        staging_table = f"{load.table}_load_{uuid.uuid4().hex[:12]}"
        staging_types = {
            **column_types,
            "row_identity": "CHAR(32)",
            "sent_at": "BIGINT",
        }
        with self._transaction(spark) as connection:
            if not _has_table(connection, load.table):
                _execute(
                    connection,
                    _create_table_sql(load.table, column_types, load.primary_key),
                )
            _execute(connection, _create_table_sql(staging_table, staging_types))
        cleanup.callback(self._run, spark, f"DROP TABLE {staging_table}")
        dedup_columns = {
            "row_identity": md5(to_json(struct(*load.identity))),
            "sent_at": expr("bigint(java_method('java.lang.System', 'nanoTime'))"),
        }
        writer = _encode_null_strings(
            load.rows.withColumns(dedup_columns), staging_types
        ).write
        writer.options(batchsize=10_000, numPartitions=self.max_connections)
        writer.jdbc(self.url, staging_table, "append", dict(self.properties))
        self._run(
            spark,
            f'CREATE INDEX {staging_table}_copies ON {staging_table} ("row_identity", "sent_at")',
        )
        return staging_table

    def _typed(self, load: TableLoad) -> dict[str, str]:
        jvm_sql = load.rows.sparkSession._jvm.org.apache.spark.sql
        dialect = jvm_sql.jdbc.JdbcDialects.get(self.url)
        jdbc_type = dialect.getJDBCType(jvm_sql.types.DataTypes.StringType)
        text_type = (
            jdbc_type.get().databaseTypeDefinition()
            if jdbc_type.isDefined()
            else UNBOUNDED_TEXT_TYPE
        )
        return {
            c: text_type if sql_type == UNBOUNDED_TEXT_TYPE else sql_type
            for c, sql_type in load.columns.items()
        }

    def _run(self, spark: SparkSession, *statements: str) -> None:
        with self._transaction(spark) as connection:
            for statement in statements:
                _execute(connection, statement)

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator:
        properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def get_default_database(spark: SparkSession) -> Database:
    """Return the database configured for the session, falling back to an embedded one."""
    settings = {
        n: spark.conf.get(SETTINGS_PREFIX + n, None)
        for n in ("url", "user", "password")
    }
    if url := settings.pop("url"):
        return Database(url, {name: value for name, value in settings.items() if value})
    return create_embedded_database(spark)


def create_embedded_database(spark: SparkSession) -> Database:
    """Create an embedded Apache Derby database in the driver JVM, without opening a port.

    Executors in other processes can't connect to it, so it only supports local sessions.
    """
    if not is_single_process(spark):
        raise ValueError(
            f"set {SETTINGS_PREFIX}url to a database that the executors can reach"
        )
    # Derby parses a leading // as a server address; a qualified local path has a single slash.
    db_path = qualify_path(spark, allocate_scratch_folder(spark)).removeprefix("file:")
    system = spark._jvm.java.lang.System
    # Prevent Derby from writing a log file to the working directory.
    system.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return Database(f"jdbc:derby:{db_path};create=true", max_connections=4)


def to_sql_column_types(
    schema_ddl: str, max_lengths: Mapping[str, int] | None = None
) -> dict[str, str]:
    """Map a Spark DDL schema to SQL column types. Strings are unbounded unless in `max_lengths`."""
    column_types = {
        column.name: (
            UNBOUNDED_TEXT_TYPE
            if column.dataType == StringType()
            else column.dataType.simpleString()
        )
        for column in StructType.fromDDL(schema_ddl)
    }
    return column_types | {
        name: f"VARCHAR({limit})" for name, limit in (max_lengths or {}).items()
    }


def exceeds_varchar(max_lengths: Mapping[str, int]) -> Column:
    """Check whether any column exceeds its max length in UTF-16 code units (the strictest count)."""
    checks = [
        f"octet_length(encode({c}, 'UTF-16BE')) > {2 * limit}"
        for c, limit in max_lengths.items()
    ]
    return expr(f"coalesce({' OR '.join(checks)}, false)")


def _encode_null_strings(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Encode null strings as empty: Spark binds them as CLOB, which Derby rejects for VARCHAR."""
    return df.selectExpr(
        *(
            (
                f"coalesce(string({column}), '') AS {column}"
                if "CHAR" in sql_type
                else column
            )
            for column, sql_type in column_types.items()
        )
    )


def _restore_nulls_sql(column_types: Mapping[str, str]) -> str:
    """Build a SELECT list that converts empty strings (never present in clean rows) back to null."""
    return ", ".join(
        (
            f'CASE WHEN LENGTH("{c}") > 0 THEN "{c}" END'
            if "CHAR" in sql_type
            else f'"{c}"'
        )
        for c, sql_type in column_types.items()
    )


def _quote_columns(columns: Mapping[str, str]) -> str:
    return ", ".join(f'"{column}"' for column in columns)


def _create_table_sql(
    table: str, column_types: Mapping[str, str], primary_key: str | None = None
) -> str:
    definitions = [
        f'"{column}" {sql_type}' for column, sql_type in column_types.items()
    ]
    if primary_key:
        definitions.append(f'PRIMARY KEY ("{primary_key}")')
    return f"CREATE TABLE {table} ({', '.join(definitions)})"


def _has_table(connection, table: str) -> bool:
    metadata = connection.getMetaData()
    stored_name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
    pattern = stored_name.replace("_", metadata.getSearchStringEscape() + "_")
    return metadata.getTables(None, connection.getSchema(), pattern, None).next()


def _execute(connection, statement: str) -> None:
    connection.createStatement().executeUpdate(statement)
