"""Tests that streaming jobs produce the same tables regardless of arrival order and restarts."""

import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from queue import Queue

import pytest
from pyspark.errors import StreamingQueryException

from starloom.catalog import JOBS
from starloom.landing.convert import convert_landing_files
from starloom.operators.skew import NO_HOT_KEYS, HotKeys
from starloom.sources.batches import AppendTable
from starloom.sources.raw import BATCH_BYTES_SETTING, stream_raw
from starloom.streaming.history import MAX_IN_LIST_KEYS, run_with_history
from starloom.streaming.runner import INTERVAL_SETTING, run_batches
from tests.support import (
    assert_rows_equal,
    to_multiset,
    append_raw_rows,
    get_file_mtimes,
    read_raw_table,
    submit_jobs_concurrently,
)

INPUTS = {
    "stream_clean_orders": ["raw_orders"],
    "stream_daily_orders": ["raw_orders"],
    "stream_orders_user_lookup": ["raw_orders"],
    "stream_orders_with_delays": ["raw_orders", "raw_order_delays"],
    "stream_latest_order_merchant": ["raw_order_merchants"],
    "stream_merchant_versions": ["raw_merchants"],
    "stream_pair_line_items": ["raw_line_products", "raw_line_prices"],
}


def run_stream_with_restart(spark, job, tables, feeds_dir, work_dir):
    """Stream the input in two random halves, simulating a crash just before the first is committed."""
    append_raw_rows(
        work_dir, "raw_user_files", read_raw_table(feeds_dir, "raw_user_files")
    )
    for half in range(2):
        for table in tables:
            rows = read_raw_table(feeds_dir, table)
            indices = random.Random(table).sample(range(rows.num_rows), rows.num_rows)
            append_raw_rows(work_dir, table, rows.take(indices[half::2]))
        for commit_file in work_dir.glob("out/**/checkpoint/commits/*"):
            commit_file.unlink()
        result_df = JOBS[job](spark, str(work_dir), str(work_dir / "out"))
    return result_df.toArrow()


@pytest.fixture(scope="module")
def results(request, spark, feeds_dir, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("streams")
    yield from submit_jobs_concurrently(
        request,
        lambda job: run_stream_with_restart(
            spark, job, INPUTS[job], feeds_dir, base_dir / job
        ),
    )


def test_streaming_file_conversion_matches_batch(spark, feeds_dir, tmp_path):
    report = run_stream_with_restart(
        spark, "stream_landing_files", ["landing_files"], feeds_dir, tmp_path
    )
    files = read_raw_table(feeds_dir, "landing_files").to_pylist()
    batch_dir = tmp_path / "batch"
    append_raw_rows(
        batch_dir,
        "landing_files",
        [f for f in files if not f["file_path"].endswith(".csv")],
    )
    assert_rows_equal(
        report,
        convert_landing_files(spark, batch_dir, batch_dir)
        .drop("csv_path", "error")
        .toArrow(),
    )
    stream_output, batch_output = (
        {
            path.relative_to(folder): path.read_bytes()
            for path in get_file_mtimes(folder / "converted")
        }
        for folder in (tmp_path / "out", batch_dir)
    )
    assert stream_output and stream_output == batch_output


def test_micro_batch_loads_history_only_for_its_keys(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "1")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    for i in range(10):
        append_raw_rows(
            tmp_path, "raw_order_delays", [(f"o-{i}", "1"), (f"o-{i + 1}", "2")]
        )
        time.sleep(0.02)  # The file source processes files in modification time order.
    batches = []
    stream_df = stream_raw(session, str(tmp_path), "raw_order_delays")
    hot_keys = HotKeys(lambda: ["o-3"])
    run_with_history(
        stream_df,
        "order_id",
        tmp_path,
        hot_keys,
        lambda df, *_: batches.append(to_multiset(df)),
    )
    assert len(batches) == 10
    for i, rows in enumerate(batches[1:], 1):
        existing_key, new_key = f"o-{i}", f"o-{i + 1}"
        assert rows == Counter(
            [
                (existing_key, "2", False),
                (existing_key, "1", True),
                (new_key, "2", True),
            ]
        )


def test_large_micro_batch_loads_history_without_state_store(any_spark, tmp_path):
    num_keys, batches = 2 * MAX_IN_LIST_KEYS, []
    first_ids = range(num_keys)
    second_ids = range(num_keys // 2, 2 * num_keys)
    for ids in (first_ids, second_ids):
        append_raw_rows(
            tmp_path, "raw_order_delays", [(None, "1"), *((f"o-{n}", "1") for n in ids)]
        )
        stream_df = stream_raw(any_spark, str(tmp_path), "raw_order_delays")
        run_with_history(
            stream_df,
            "order_id",
            tmp_path,
            NO_HOT_KEYS,
            lambda df, *_: batches.append(to_multiset(df)),
        )
    history_rows = [(f"o-{n}", "1", False) for n in first_ids if n in second_ids]
    assert batches[1] == Counter(
        history_rows + [(f"o-{n}", "1", True) for n in second_ids]
    )
    assert not (tmp_path / "checkpoint/state").exists()


def test_stream_resumes_from_failed_micro_batch(spark, tmp_path):
    for i in range(3):
        append_raw_rows(tmp_path, "raw_order_delays", [(f"o-{i}", "1")])
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "1")
    stream_df = stream_raw(session, str(tmp_path), "raw_order_delays")
    table = AppendTable(session, str(tmp_path / "rows"), stream_df.schema)

    def append_then_fail(batch_df, batch_id):
        table.append(batch_df, batch_id)
        if batch_id == 1:
            raise OSError("a fault made up for the test")

    with pytest.raises(StreamingQueryException):
        run_batches(stream_df, str(tmp_path), append_then_fail)
    assert table.batches() == [0, 1]
    run_batches(stream_df, str(tmp_path), table.append)
    assert_rows_equal(table.read(), [(f"o-{i}", "1") for i in range(3)])


def test_stream_with_trigger_interval_polls_for_new_files(spark, tmp_path):
    append_raw_rows(tmp_path, "raw_order_delays", [("first", "1")])
    session = spark.newSession()
    session.conf.set(INTERVAL_SETTING, "200 milliseconds")
    stream_df = stream_raw(session, str(tmp_path), "raw_order_delays")
    received = Queue()
    with ThreadPoolExecutor(1) as pool:
        pool.submit(
            run_batches,
            stream_df,
            str(tmp_path),
            lambda df, _: received.put(df.first()),
        )
        try:
            assert received.get(timeout=120).order_id == "first"
            append_raw_rows(tmp_path, "raw_order_delays", [("second", "1")])
            assert received.get(timeout=120).order_id == "second"
        finally:
            for query in session.streams.active:
                query.stop()
