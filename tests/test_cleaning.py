"""Tests for the output files and row counts of the cleaning jobs."""

import csv
import json

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from starloom.cleaning.jobs import clean_feed, clean_order_merchants, clean_orders
from starloom.plans.lines import build_line_item_source
from tests.support import assert_rows_equal, append_raw_rows

VALID_ORDER = ("order_data_1.csv", 0, " o-1 ", "USER00001", "13days", "2022-03-25")
INVALID_DATE_ORDER = ("order_data_1.csv", 1, "o-2", "USER00001", "13days", "03/25/2022")


def read_csv_folder(directory):
    lines_per_file = [
        path.read_text().splitlines(keepends=True) for path in directory.glob("*.csv")
    ]
    return [record for lines in lines_per_file for record in csv.DictReader(lines)]


def test_clean_and_issue_rows_are_partitioned_counted_and_overwritten(spark, tmp_path):
    orders_dir = tmp_path / "out/cleaned/orders"
    append_raw_rows(tmp_path / "first", "raw_orders", [VALID_ORDER, INVALID_DATE_ORDER])
    clean_orders(spark, tmp_path / "first", tmp_path / "out")
    assert pq.read_table(orders_dir / "is_issue=false")["order_id"].to_pylist() == [
        "o-1"
    ]
    assert pq.read_table(orders_dir / "is_issue=true")["order_id"].to_pylist() == [
        "o-2"
    ]

    append_raw_rows(tmp_path / "second", "raw_orders", [VALID_ORDER])
    clean_orders(spark, tmp_path / "second", tmp_path / "out")
    assert not (orders_dir / "is_issue=true").exists()
    assert json.loads((orders_dir / "_counts.json").read_text()) == {
        "clean_rows": 1,
        "issue_rows": 0,
    }


def test_nulls_are_empty_fields_in_csv(spark, tmp_path):
    append_raw_rows(tmp_path, "raw_orders", [INVALID_DATE_ORDER])
    clean_feed(spark, "orders", tmp_path, tmp_path / "out", "csv")
    (issue_row,) = read_csv_folder(tmp_path / "out/cleaned/orders/is_issue=true")
    assert (issue_row["transaction_date"], issue_row["estimated_arrival_days"]) == (
        "",
        "13",
    )


def test_missing_feed_raises_error(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        clean_orders(spark, tmp_path)


def test_deduplication_keeps_row_from_last_file_by_code_point_even_if_incomplete(
    spark, tmp_path
):
    rows = [("a.csv", 0, "o-1", "M1", " nan"), ("Z.csv", 9, "o-1 ", "M2", "S2")]
    append_raw_rows(tmp_path, "raw_order_merchants", rows)
    assert_rows_equal(
        clean_order_merchants(spark, tmp_path), [("a.csv", 0, "o-1", "M1", None, True)]
    )


def test_line_source_is_built_and_exported_without_campaign_feed(spark, tmp_path):
    append_raw_rows(tmp_path, "raw_orders", [VALID_ORDER])
    append_raw_rows(tmp_path, "raw_order_merchants")
    products = [("f", 0, "o-1", "P2", 'a "b", c'), ("f", 1, "o-1", "P1", "d")]
    append_raw_rows(
        tmp_path, "raw_line_products", [*products, ("f", 2, "o-2", "P1", "d")]
    )
    prices = [
        ("f", 0, "o-1", "1.50", "2px"),
        ("f", 1, "o-1", "4", "1"),
        ("f", 2, "o-2", "1", "1"),
    ]
    append_raw_rows(tmp_path, "raw_line_prices", prices)
    df = build_line_item_source(spark, tmp_path, tmp_path / "out")
    assert_rows_equal(
        df.where("is_issue").select("order_id", "campaign_id"), [("o-2", None)]
    )
    exported = read_csv_folder(tmp_path / "out/exports/line_source")
    amounts = {record["product_name"]: record["line_amount"] for record in exported}
    assert amounts == {"d": "3.00", 'a "b", c': "4.00"}
