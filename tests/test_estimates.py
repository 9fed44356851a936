"""Compare sketch-based estimates with exact results."""

import numpy as np
import pytest

from starloom.audits.feeds import (
    approx_feed_profile,
    approx_hot_keys,
    find_frequent_values,
)
from starloom.reports.fulfilment import approx_distinct_buyers
from starloom.reports.sales import approx_order_value_percentiles
from tests.support import (
    assert_rows_equal,
    append_raw_rows,
    sample_dir,
    run_specification,
)


def assert_estimates_within_tolerance(actual, estimate_column, expected, exact_column):
    """Assert that estimates are within 5% or 2 of the exact values and that all other columns are equal."""
    other_columns = expected.drop_columns(exact_column)
    assert_rows_equal(actual, other_columns)
    sort_keys = [(name, "ascending") for name in other_columns.column_names]
    expected_values = pytest.approx(
        expected.sort_by(sort_keys)[exact_column].to_pylist(), rel=0.05, abs=2
    )
    assert actual.sort_by(sort_keys)[estimate_column].to_pylist() == expected_values


def test_distinct_buyers_when_cardinality_exceeds_sketch_size(spark, tmp_path):
    row_numbers = range(90_000)
    orders = [
        ("f", n, f"o{n}", f"u{n % 50_000}", "1", f"202{n % 3}-01-01")
        for n in row_numbers
    ]
    append_raw_rows(
        tmp_path,
        "raw_orders",
        [*orders, ("g", 0, *orders[1][2:]), ("g", 1, "o2", "nan")],
    )
    assignments = [
        ("f", n, f"o{n}", "large" if n % 5 else f"m{n % 7}", "s") for n in row_numbers
    ]
    append_raw_rows(tmp_path, "raw_order_merchants", assignments[:-9])
    actual = approx_distinct_buyers(spark, tmp_path, tmp_path / "out").toArrow()
    assert_estimates_within_tolerance(
        actual,
        "approx_buyers",
        run_specification(tmp_path, "exact_distinct_buyers"),
        "buyers",
    )
    assert (tmp_path / "out/buyer_sketches/_SUCCESS").exists()


def test_feed_profile(spark, feeds_dir):
    actual = approx_feed_profile(spark, feeds_dir)
    expected = run_specification(feeds_dir, "exact_feed_profile")
    assert_estimates_within_tolerance(
        actual.toArrow(), "approx_distinct", expected, "distinct_values"
    )


def test_hot_keys(spark):
    input_dir = sample_dir("sf0.01")
    hot_keys = {row[:2]: row for row in approx_hot_keys(spark, input_dir).collect()}
    for expected in run_specification(input_dir, "exact_key_counts").to_pylist():
        total = expected["total_rows"]
        count = expected["key_rows"]
        if row := hot_keys.pop((expected["key_column"], expected["key_value"]), None):
            assert row.total_rows == total
            assert count >= 0.005 * total >= abs(row.approx_rows - count)
        else:
            assert count < 0.01 * total
    assert not hot_keys


def test_detects_hot_key_when_cardinality_exceeds_sketch_size(spark):
    key_expr = (
        "CASE WHEN id % 100 = 0 THEN 'hot' WHEN id % 3 > 0 THEN string(id) END AS key"
    )
    (row,) = find_frequent_values(
        spark.range(600_000).selectExpr(key_expr), ["key"], 0.01
    ).collect()
    assert row.key_value == "hot" and row.approx_rows == pytest.approx(6000, abs=400)
