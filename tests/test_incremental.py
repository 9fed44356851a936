"""Incremental loads match a full load, preserve their keys and are idempotent."""

import shutil

import pytest

from starloom.cleaning.feeds import FEEDS, RawFeeds
from starloom.incremental.line_fact import _filter_feeds_by_month, reload_fact_months
from starloom.incremental.merchants import (
    AssignmentTable,
    find_orders_to_rekey,
    upsert_order_merchants,
)
from starloom.incremental.refresh import refresh_incrementally
from starloom.incremental.users import merge_user_versions
from starloom.plans.warehouse import Warehouse, build_dim_merchant
from starloom.sources.batches import UpsertTable
from tests.support import (
    assert_rows_equal,
    to_multiset,
    append_raw_rows,
    read_raw_table,
    run_specification,
)

SPECIFICATIONS = {
    "dim_campaign": "campaign_members",
    "dim_merchant": "merchant_members",
    "dim_product": "product_members",
    "dim_staff": "staff_members",
    "dim_user": "user_members",
    "fact_line_item": "line_facts",
    "fact_orders": "order_facts",
    "fact_campaigns": "campaign_facts",
}


def test_upserts_update_delete_and_compact(spark, tmp_path):
    schema = "key string, value int"
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], compact_every=2)

    def make_df(*rows):
        return spark.createDataFrame(list(rows), schema)

    table.upsert(make_df(("a", 1), ("b", 1), ("c", 1)), 0)
    table.upsert(make_df(("a", None)), 1, removed=make_df(("b", 1)))
    table.upsert(make_df(("c", 2)), 2)
    assert_rows_equal(table.read(), [("a", None), ("c", 2)])
    assert_rows_equal(
        table.read(before=1, matching=make_df(("b", 0), ("b", 0)).select("key")),
        [("b", 1)],
    )
    (tmp_path / "changes/batch=2/_SUCCESS").unlink()
    assert table.next_batch() == 2
    assert_rows_equal(table.read(), [("a", None), ("c", 1)])


@pytest.fixture(scope="module")
def earlier_star(spark, feeds_dir, tmp_path_factory):
    """Return a directory with a `star` loaded from most rows of each feed, and the late rows in `arrived`."""
    base_dir = tmp_path_factory.mktemp("incremental")
    for feed in FEEDS.values():
        rows = read_raw_table(feeds_dir, feed.raw_table).to_pylist()
        late_mask = [
            row.get("row_no", index) % 9 == 4 for index, row in enumerate(rows)
        ]
        for split_name, select_late in [("earlier", False), ("arrived", True)]:
            split_rows = [
                row for row, is_late in zip(rows, late_mask) if is_late == select_late
            ]
            append_raw_rows(base_dir / split_name, feed.raw_table, split_rows)
    initial_feeds = RawFeeds(spark, base_dir / "earlier")
    Warehouse(spark, base_dir / "star").load_through("fact_campaigns", initial_feeds)
    return base_dir


def read_warehouse_tables(spark, warehouse_dir):
    warehouse = Warehouse(spark, warehouse_dir)
    return {table: warehouse.read(table).toArrow() for table in SPECIFICATIONS}


def assert_referential_integrity(tables):
    for dimension in ("user", "merchant", "staff"):
        surrogate_key = f"{dimension}_key"
        natural_key = f"{dimension}_id"
        members = set(
            to_multiset(
                tables[f"dim_{dimension}"], surrogate_key, natural_key, "version_no"
            )
        )
        for fact in ("fact_line_item", "fact_orders"):
            assert (
                set(
                    to_multiset(
                        tables[fact], surrogate_key, natural_key, f"{dimension}_version"
                    )
                )
                <= members
            )


def count_shuffle_records(spark, job_group):
    """Return the total number of shuffle records written by a job group."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def test_late_arriving_assignment_file_is_ordered_by_file_name(spark, tmp_path):
    assignments = AssignmentTable(spark, str(tmp_path / "table"))
    for source_file, merchant_id in [
        ("b", "M2"),
        ("c", "M2"),
        ("a", "M1"),
        ("a", "M1"),
    ]:
        append_raw_rows(
            tmp_path / source_file,
            "raw_order_merchants",
            [(source_file, 0, "o", merchant_id, "S")],
        )
        assignments.apply(
            RawFeeds(spark, tmp_path / source_file).raw("order_merchants")
        )
    assert_rows_equal(assignments.complete(), [("o", "M2", "S", "a", "c", 1)])


def test_assignment_upsert_is_idempotent_and_independent_of_batching(
    spark, feeds_dir, tmp_path
):
    expected = run_specification(feeds_dir, "upsert_order_merchants")
    assert_rows_equal(
        upsert_order_merchants(spark, feeds_dir, tmp_path, loads=3), expected
    )
    assert_rows_equal(
        upsert_order_merchants(spark, feeds_dir, tmp_path, loads=1), expected
    )


def test_backdated_merchant_version_rekeys_only_affected_orders(spark, tmp_path):
    dates = ["2021-01-01", "2022-03-01", "2022-09-01"]
    append_raw_rows(
        tmp_path,
        "raw_orders",
        [("f", n, day, "U", "1", day) for n, day in enumerate(dates)],
    )
    append_raw_rows(
        tmp_path,
        "raw_order_merchants",
        [("f", n, day, "M", "S") for n, day in enumerate(dates)],
    )
    append_raw_rows(tmp_path, "raw_merchants", [(0, "M", "2022-06-01", "Known")])
    build_dim_merchant(spark, tmp_path, tmp_path / "out")
    append_raw_rows(tmp_path, "raw_merchants", [(1, "M", "2022-01-01", "Back-dated")])
    orders_to_rekey = find_orders_to_rekey(spark, tmp_path, tmp_path / "out").drop(
        "source_file", "row_no"
    )
    expected = [
        (dates[0], "M", 0, 1, "before_first", "before_first"),
        (dates[1], "M", 0, 1, "before_first", "in_range"),
    ]
    assert_rows_equal(orders_to_rekey, expected)


def test_large_reload_filters_out_other_months_at_scan(spark_at_scale, tmp_path):
    orders = [("f", n, f" o-{n}") for n in range(1000)]
    dates = [f"2022-{n % 10 + 1:02d}-01" for n in range(1000)]
    append_raw_rows(
        tmp_path,
        "raw_orders",
        [(*order, "U", "1", day) for order, day in zip(orders, dates)],
    )
    feeds = ("line_products", "line_prices", "order_merchants")
    for feed in feeds:
        append_raw_rows(
            tmp_path, FEEDS[feed].raw_table, [(*order, "1", "1") for order in orders]
        )
    january_feeds = _filter_feeds_by_month(RawFeeds(spark_at_scale, tmp_path), [202201])
    for feed in feeds:
        order_ids = set(to_multiset(january_feeds.clean(feed), "order_id"))
        assert {(f"o-{n}",) for n in range(0, 1000, 10)} <= order_ids and len(
            order_ids
        ) < 200
