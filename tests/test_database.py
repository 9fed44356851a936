"""Tests for publishing tables, using a database embedded in the test JVM."""

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from starloom.sources.database import (
    TableLoad,
    create_embedded_database,
    to_sql_column_types,
)
from starloom.sources.files import CHECKPOINT_SETTING
from tests.support import assert_rows_equal

COLUMNS = {"number": "INT", "name": "VARCHAR(3)"}


@pytest.fixture(scope="module")
def database(spark):
    return create_embedded_database(spark)


@pytest.fixture
def spark_with_folder_uri(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_SETTING, f"file://{tmp_path}/shared folder")
    return session


def test_failed_load_leaves_all_tables_unchanged(spark, database):
    def make_load(table, *rows):
        df = spark.createDataFrame(list(rows), "number int, name string")
        return TableLoad(table, COLUMNS, df, ["name"], primary_key="number")

    database.replace(make_load("kept", (1, "old")), make_load("beside", (1, "old")))
    with pytest.raises(Py4JJavaError, match="truncation"):
        database.replace(make_load("kept", (2, "long")))
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.replace(
            make_load("kept", (2, "new")), make_load("beside", (2, "a"), (2, "b"))
        )
    for table in ("kept", "beside"):
        assert_rows_equal(database.read(spark, table, ["number"]), [(1, "old")])


def test_rows_from_retried_tasks_are_deduplicated(spark, database):
    df = spark.sql(
        "VALUES (-1, 'a', 1), (-1, 'a', 1), (-1, 'a', 2) AS t(number, name, position)"
    )
    database.replace(TableLoad("retried", COLUMNS, df, identity=["position"]))
    assert_rows_equal(database.read(spark, "retried", ["number"]), [(-1, "a")] * 2)


def test_unbounded_text_round_trips_unchanged(spark, database):
    rows = list(enumerate([None, "", " a ", "😀" * 40_000]))
    schema = "number int, name string"
    df = spark.createDataFrame(rows, schema)
    database.replace(TableLoad("texts", to_sql_column_types(schema), df, ["number"]))
    assert_rows_equal(database.read(spark, "texts", ["number"]), rows)
