"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from starloom.cleaning.feeds import FEEDS, RawFeeds
from starloom.operators.skew import fits_broadcast
from starloom.plans import facts
from starloom.plans.lines import (
    build_clean_line_source,
    build_line_source,
    pair_order_lines,
)
from starloom.plans.star import open_star_schema
from starloom.plans.warehouse import check_referential_integrity
from tests.support import assert_rows_equal, append_raw_rows

# The JVM interprets methods with more bytes of bytecode than this instead of JIT-compiling them.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture(scope="module")
def without_broadcasts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("feed", FEEDS)
def test_cleaning_is_jit_compilable_and_shuffles_only_to_match_rows(
    feed, without_broadcasts, feeds_dir, plan_of
):
    clean_df = RawFeeds(without_broadcasts, feeds_dir).clean(feed)
    plan = plan_of(clean_df)
    assert "Python" not in plan
    assert ("Exchange" in plan) == (feed in ("users", "campaigns", "order_merchants"))
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(clean_df, "codegen"))
    assert 0 < max(map(int, method_sizes)) <= JIT_METHOD_SIZE_LIMIT


def test_line_source_shuffles_each_input_once(without_broadcasts, feeds_dir, plan_of):
    plan = plan_of(build_line_source(RawFeeds(without_broadcasts, feeds_dir)))
    assert re.findall(r"Exchange (\w+\(\w+)", plan) == ["hashpartitioning(order_id"] * 4
    assert plan.count("FileScan") == 5


def test_clean_line_source_joins_line_items_once(
    without_broadcasts, feeds_dir, plan_of
):
    feeds = RawFeeds(without_broadcasts, feeds_dir)
    lines_df = build_clean_line_source(feeds)
    plan = plan_of(lines_df, "formatted")
    join_outputs = re.findall(
        r"\(\d+\) SortMergeJoin.*?Input \[\d+\]: (.*?)\n", plan, re.DOTALL
    )
    assert (
        len(join_outputs) == 3
        and sum("unit_price" in columns for columns in join_outputs) == 1
    )
    assert count_exchanges_with_column("order_id", plan) == 4
    assert_rows_equal(
        lines_df,
        build_line_source(feeds).where("NOT is_issue").drop("is_issue").toArrow(),
    )


@pytest.mark.parametrize("hot_rows", [10**6, 200])
def test_line_pairing_uses_order_preserving_product_encoding(
    spark, tmp_path, plan_of, monkeypatch, hot_rows
):
    names = ["pin", "Pin", "\uffee", "\U0001f4cc", "Pin b", None]
    order_ids = [f"o{n % 40}" if n % 2 else "hot" for n in range(1200)]
    products = [
        ("f", n, order_id, f"P{n % 11}", names[n % 7 % 6])
        for n, order_id in enumerate(order_ids)
    ]
    append_raw_rows(tmp_path, "raw_line_products", products)
    append_raw_rows(
        tmp_path,
        "raw_line_prices",
        [("f", n, o, "1", str(n)) for n, o in enumerate(order_ids)],
    )
    session = spark.newSession()
    session.conf.set("spark.starloom.smallTableBytes", "0")
    session.conf.set("spark.starloom.hotKeyRows", hot_rows)
    monkeypatch.setattr(
        "starloom.plans.lines.fits_broadcast", lambda df: False, raising=False
    )

    feeds = RawFeeds(session, tmp_path)
    lines_df = pair_order_lines(feeds).drop("unit_price", "line_amount")
    assert feeds.hot("line_products").values == (["hot"] if hot_rows == 200 else [])
    assert (
        count_exchanges_with_column("product_name", plan_of(lines_df, "formatted")) == 0
    )
    expected = []
    for order_id in set(order_ids):
        order_products = sorted(
            row[3:] for row in products if row[2] == order_id and row[4]
        )
        quantities = [n for n, other_id in enumerate(order_ids) if other_id == order_id]
        expected += [
            (order_id, n, *product, quantities[n])
            for n, product in enumerate(order_products)
        ]
    assert_rows_equal(lines_df, expected)


def test_broadcast_threshold_is_respected(
    spark, without_broadcasts, feeds_dir, plan_of
):
    lines_df = open_star_schema(without_broadcasts, feeds_dir).lines(
        "product_type", "merchant_name"
    )
    assert not re.search("Broadcast|Cartesian|SinglePartition", plan_of(lines_df))
    assert fits_broadcast(spark.range(1000)) and not fits_broadcast(
        spark.range(1_000_000)
    )


def test_reports_scan_only_required_feeds(spark, feeds_dir):
    scanned_tables = {
        path.split("/")[-2]
        for path in open_star_schema(spark, feeds_dir).lines().inputFiles()
    }
    required_feeds = ["line_products", "line_prices", "orders", "order_campaigns"]
    assert scanned_tables == {
        f"{FEEDS[feed].raw_table}.parquet" for feed in required_feeds
    }


def test_fact_tables_reuse_materialized_line_pairing(spark, feeds_dir):
    fact_dfs = open_star_schema(spark, feeds_dir).facts()
    line_inputs, order_inputs = (
        {path.split("/")[-2] for path in df.inputFiles()} for df in fact_dfs
    )
    raw_line_tables = {
        f"{FEEDS[feed].raw_table}.parquet" for feed in ("line_products", "line_prices")
    }
    assert "scratch" in line_inputs & order_inputs and not raw_line_tables & (
        line_inputs | order_inputs
    )


def count_exchanges_with_column(column, plan):
    inputs = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan)
    return sum(column in columns for columns in inputs)


def test_referential_integrity_flags_null_and_orphan_keys_without_fan_out(any_spark):
    tables = {
        "dim_user": any_spark.sql("VALUES (1L), (1L), (3L), (NULL) t(user_key)"),
        "fact_orders": any_spark.sql("VALUES (1L), (2L), (2L), (NULL) t(user_key)"),
    }
    fact_df, is_dangling = check_referential_integrity(tables, "fact_orders")
    checked_df = fact_df.select(
        "user_key", is_dangling["user_key"].alias("is_dangling")
    )
    assert_rows_equal(checked_df, [(1, False), (2, True), (2, True), (None, True)])
