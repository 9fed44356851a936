"""Helpers that build input directories and compare results."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from starloom.sources.raw import RAW_SCHEMAS
from starloom.specifications import inline_dependencies

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, such as 'sf0.01'."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return str(Path(data_dir) / scale_factor)


def raw_table(table: str, rows: Iterable[Mapping | Sequence] = ()) -> pa.Table:
    """Build an Arrow table with a raw table's schema from mappings or positional rows; omitted fields are null."""
    columns = (column.split() for column in RAW_SCHEMAS[table].split(","))
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def read_raw_table(input_dir: str | Path, table: str) -> pa.Table:
    """Read a raw table from an input directory."""
    return pq.read_table(f"{input_dir}/{table}.parquet", schema=raw_table(table).schema)


def append_raw_rows(
    input_dir: str | Path, table: str, rows: pa.Table | Iterable = ()
) -> None:
    """Append the given rows to a raw table as a new Parquet file."""
    table_dir = Path(input_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    rows = rows if isinstance(rows, pa.Table) else raw_table(table, rows)
    # Write to a hidden file, then rename, so a running stream never reads a partial file.
    pq.write_table(rows, table_dir / ".draft")
    (table_dir / ".draft").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def run_sql(input_dir: str | Path, statement: str) -> pa.Table:
    """Run a DuckDB statement against the raw tables in an input directory."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("raw_*.parquet"):
            connection.register(path.stem, read_raw_table(input_dir, path.stem))
        return connection.sql(statement).to_arrow_table()


def run_specification(input_dir: str | Path, source: str) -> pa.Table:
    """Run a SQL specification; `source` is its name, optionally with a WHERE clause."""
    return run_sql(input_dir, inline_dependencies(f"SELECT * FROM {source}"))


def as_arrow(rows: DataFrame | pa.Table) -> pa.Table:
    """Collect a DataFrame as an Arrow table; return an Arrow table unchanged."""
    return rows.toArrow() if isinstance(rows, DataFrame) else rows


def to_multiset(rows: DataFrame | pa.Table, *columns: str) -> Counter:
    """Return the rows as a multiset of tuples, with floats rounded to nine significant digits."""
    table = as_arrow(rows)
    values = [table[column].to_pylist() for column in columns or table.column_names]
    return Counter(tuple(map(_normalize_value, row)) for row in zip(*values))


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: pa.Table | Iterable[tuple]
) -> None:
    """Assert that rows are equal as multisets; an expected table may omit columns, such as surrogate keys."""
    if isinstance(expected, pa.Table):
        actual_rows = to_multiset(actual, *expected.column_names)
        expected_rows = to_multiset(expected)
    else:
        actual_rows = to_multiset(actual)
        expected_rows = Counter(expected)
    diff = {
        "missing": list(expected_rows - actual_rows)[:5],
        "surplus": list(actual_rows - expected_rows)[:5],
    }
    assert diff == {"missing": [], "surplus": []}


def get_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under a directory."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def submit_jobs_concurrently(
    request: pytest.FixtureRequest, run_job: Callable
) -> Iterator[dict[str, Future]]:
    """Call `run_job` concurrently on each selected test's `job` parameter, for use in a module-scoped fixture.

    Small jobs spend most of their time in query planning, which uses only one core.
    """
    tests = [test for test in request.session.items if test.module is request.module]
    tests = [test for test in tests if request.fixturename in test.fixturenames]
    pool = ThreadPoolExecutor(4)
    jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)
    yield {job: pool.submit(run_job, job) for job in jobs}
    pool.shutdown(cancel_futures=True)


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.9g}")
    return tuple(value) if isinstance(value, list) else value
