"""Shared fixtures for Spark sessions and input directories."""

import pytest
from starloom.session import build_session
from starloom.sources.raw import RAW_SCHEMAS
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import append_raw_rows, read_raw_table, sample_dir

# Test jobs are too short to benefit from the optimising JIT compiler.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow two attempts per task so that tests can inject a task failure.
    with build_session("local[*,2]", spark_conf) as session:
        session.sparkContext.setLogLevel("FATAL")
        if not session.conf.get("spark.checkpoint.dir", None):
            session.sparkContext.setCheckpointDir(
                str(tmp_path_factory.mktemp("shared"))
            )
        yield session


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    """Return a session that forces large-table plans: no broadcasts, hot-key threshold of 4 rows."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.starloom.smallTableBytes", "0")
    session.conf.set("spark.starloom.hotKeyRows", "4")
    return session


@pytest.fixture(params=["spark", "spark_at_scale"])
def any_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def feeds_dir(tmp_path_factory):
    """Return a directory containing the smallest sample dataset plus the edge-case rows."""
    data_dir = tmp_path_factory.mktemp("feeds")
    for table in RAW_SCHEMAS:
        append_raw_rows(data_dir, table, read_raw_table(sample_dir("sf0.001"), table))
        append_raw_rows(data_dir, table, EDGE_CASE_ROWS.get(table, []))
    return str(data_dir)
