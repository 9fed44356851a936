"""Tests for landing file ingestion. All contents are synthetic, and some are deliberately corrupt."""

import csv
import html
import io
import json
import os
import re
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starloom.landing.cells import (
    html_first_table_cells,
    json_table_cells,
    scan_order_csv_files,
)
from starloom.landing.convert import (
    convert_department_files,
    convert_landing_files,
    select_csv_files,
    select_source_files,
    mark_up_to_date,
    exclude_up_to_date,
)
from starloom.landing.ingest import (
    import_department_files,
    import_landing_files,
    ingest_mixed_format_orders,
)
from starloom.plans.departments import warehouse_from_department_files
from starloom.sources.formats import CHUNK_ROWS
from starloom.sources.raw import read_raw
from starloom.streaming.landing import stream_landing_files
from tests.support import (
    assert_rows_equal,
    to_multiset,
    append_raw_rows,
    get_file_mtimes,
    read_raw_table,
    sample_dir,
)

OLD = datetime(2023, 1, 1)
NEW = datetime(2023, 1, 2)
HEADER = ["order_id", "user_id", "estimated arrival", "transaction_date"]


def as_csv(header, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows([header, *rows])
    return buffer.getvalue().encode()


def as_html(header, rows):
    cells = (
        "".join(f"<td>{html.escape(c or '')}</td>" for c in row)
        for row in [header, *rows]
    )
    return (
        "<table>" + "".join(f"<tr>{row}</tr>" for row in cells) + "</table>"
    ).encode()


def as_json(header, rows):
    return json.dumps([dict(zip(header, row)) for row in rows]).encode()


def as_parquet(header, rows):
    buffer = io.BytesIO()
    columns = [pa.array(column, pa.string()) for column in zip(*rows)]
    pq.write_table(pa.table(columns, names=header), buffer)
    return buffer.getvalue()


ENCODERS = {"csv": as_csv, "html": as_html, "json": as_json, "parquet": as_parquet}


def make_order_file(path, order_id, modified_at=OLD):
    encode = ENCODERS[path.rsplit(".", 1)[1].lower()]
    return (
        path,
        modified_at,
        encode(HEADER, [[order_id, 'a "b", <é>', "3days", "2022-03-01"]]),
    )


def write_files(folder, contents):
    for path, content in contents.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)


def test_html_parser_reads_only_first_uncommented_table(spark, tmp_path):
    page = b"""<!-- <table><tr><td>draft</td></tr></table> --><TABLE>
        <thead><tr><th></th><th> <b>unit&nbsp; price</b></th></tr></thead>
        <tr><th>0</th><TD>1 &lt;\n2</TD><td>extra</td></tr><tr><td> </td></tr>
        </TABLE><table><tr><th>note</th></tr><tr><td>no</td></tr></table>"""
    bad_pages = [
        b"<p>no table</p>",
        b"<table><tr><th>a</th></tr></table>",
        page + b"\xff",
        None,
    ]
    files = [(f"{i}.html", OLD, content) for i, content in enumerate(bad_pages)]
    append_raw_rows(
        tmp_path,
        "landing_files",
        [("a.HTML", OLD, page), ("a.html.bak", OLD, page), *files],
    )
    expected = [(0, 0, None, "0"), (0, 1, "unit price", "1 < 2"), (0, 2, None, "extra")]
    cells_df = html_first_table_cells(spark, tmp_path)
    assert_rows_equal(
        cells_df, [("a.HTML", *cell) for cell in [*expected, (1, 0, None, None)]]
    )


def test_json_cells_preserve_number_formatting(spark, tmp_path):
    contents = {
        "records.json": b'[{"a": 1.50, "a": 1e3}, {"A": true, "a": null}]',
        "columns.Json": b'{"a": {"x": " \\u00e9 "}, "b": {"y": -0}}',
        "cut.json": b'[{"a": 1}',
        "shape.json": b'{"a": [1]}',
        "constant.json": b'[{"a": NaN}]',
        "empty.json": b"[]",
    }
    append_raw_rows(
        tmp_path,
        "landing_files",
        [(path, OLD, content) for path, content in contents.items()],
    )
    records = [
        ("0", "a", "1e3"),
        ("0", "A", None),
        ("1", "a", None),
        ("1", "A", "true"),
    ]
    columns = [("x", "a", " é "), ("x", "b", None), ("y", "a", None), ("y", "b", "-0")]
    expected = [("records.json", *c) for c in records] + [
        ("columns.Json", *c) for c in columns
    ]
    assert_rows_equal(json_table_cells(spark, tmp_path), expected)


def test_csv_scan_maps_columns_by_file_header(spark, tmp_path):
    content = (
        b',user_id,order_id\r\n0, u ,"a,""b""\nc"\r\n\r\n1,short\r\n2,,o\r\n3,u\r1,p'
    )
    ignored_paths = ["x/order_data_1.CSV", "order_data_x/1.csv", "my_order_data_1.csv"]
    files = [(path, OLD, content) for path in ["x/order_data_1.csv", *ignored_paths]]
    append_raw_rows(
        tmp_path,
        "landing_files",
        [*files, ("order_data_2.csv", OLD, content + b"\xff")],
    )
    expected = [
        (0, 'a,"b"\nc', " u ", None, None, False),
        (1, None, None, None, None, True),
        (2, "o", None, None, None, False),
        (3, "p", "u\r1", None, None, False),
    ]
    assert_rows_equal(
        scan_order_csv_files(spark, tmp_path), [(files[0][0], *row) for row in expected]
    )


def test_conversion_skips_up_to_date_files_and_reports_failures(spark, tmp_path):
    files = [
        make_order_file("a/b/new.HTML", "1", NEW),
        make_order_file("a/b/new.csv", "stale"),
        make_order_file("same.json", "2"),
        make_order_file("same.csv", "kept"),
        make_order_file("good.parquet", "3"),
        make_order_file("../escape.json", "4"),
        ("cut.parquet", OLD, as_parquet(["a"], [["1"]])[:-9]),
        ("unfetched.json", OLD, None),
        ("empty.json", OLD, b"{}"),
        ("sheet.xlsx", OLD, b"filler"),
    ]
    append_raw_rows(tmp_path, "landing_files", files)
    report_df = convert_landing_files(spark, tmp_path, tmp_path / "out")
    expected = [
        ("a/b/new.csv", "converted", 1, False),
        ("good.csv", "converted", 1, False),
        ("empty.csv", "converted", 0, False),
        ("same.csv", "skipped", None, False),
        *(
            (path, "failed", None, True)
            for path in ("../escape.csv", "cut.csv", "unfetched.csv")
        ),
    ]
    assert_rows_equal(
        report_df.selectExpr("csv_path", "status", "data_rows", "error IS NOT NULL"),
        expected,
    )
    converted_dir = tmp_path / "out/converted"
    assert len(get_file_mtimes(converted_dir)) == 3
    assert (converted_dir / "a/b/new.csv").read_bytes() == make_order_file(
        "x.csv", "1"
    )[2]


@pytest.mark.parametrize("convert", [convert_landing_files, stream_landing_files])
def test_unwritable_path_does_not_fail_other_files(convert, spark, tmp_path):
    paths = ["good.html", "n" * 300 + ".html", "x.html", "x.csv/y.html"]
    append_raw_rows(
        tmp_path, "landing_files", [make_order_file(path, "1") for path in paths]
    )
    status = dict(
        convert(spark, str(tmp_path), tmp_path / "out")["file_path", "status"].collect()
    )
    assert [status[path] for path in paths[:2]] == ["converted", "failed"]
    assert sorted(status[path] for path in paths[2:]) == ["converted", "failed"]
    assert len(get_file_mtimes(tmp_path / "out/converted")) == 2


def test_up_to_date_files_are_filtered_before_content_is_shuffled(
    any_spark, tmp_path, capsys
):
    file_mtimes = [("old.json", OLD), ("old.csv", OLD), ("new.json", NEW)]
    append_raw_rows(
        tmp_path,
        "landing_files",
        [make_order_file(path, "1", mtime) for path, mtime in file_mtimes],
    )
    files_df = read_raw(any_spark, tmp_path, "landing_files")
    sources_df = select_source_files(files_df)
    pending_df = exclude_up_to_date(
        sources_df, mark_up_to_date(sources_df, select_csv_files(files_df))
    )
    assert_rows_equal(pending_df.select("file_path"), [("new.json",)])
    pending_df.explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning" not in plan or re.search(
        r"modified_at#\d+ >= Subquery", plan
    )


def test_incremental_conversion_rewrites_only_changed_files(spark, tmp_path):
    landing_dir = tmp_path / "Sales Department"
    converted_dir = tmp_path / "out/converted"
    write_files(
        landing_dir, {name: as_json(["a"], [["1"]]) for name in ("x/1.json", "2.json")}
    )
    convert_department_files(spark, str(landing_dir), tmp_path / "out")
    mtimes_before = get_file_mtimes(converted_dir)
    write_files(landing_dir, {"2.json": as_json(["a"], [["2"]])})
    os.utime(landing_dir / "2.json", (0, (landing_dir / "2.json").stat().st_mtime + 60))
    report_df = convert_department_files(spark, str(landing_dir), tmp_path / "out")
    assert_rows_equal(
        report_df["file_path", "status"],
        [("x/1.json", "skipped"), ("2.json", "converted")],
    )
    assert (
        get_file_mtimes(converted_dir)[converted_dir / "x/1.csv"]
        == mtimes_before[converted_dir / "x/1.csv"]
    )
    assert (converted_dir / "2.csv").read_bytes() == b"a\r\n2\r\n"


def test_ingestion_uses_latest_readable_version_of_each_file(spark, tmp_path):
    files = [
        *(make_order_file(f"order_data_{ext}.{ext}", ext) for ext in ENCODERS),
        make_order_file("order_data_1.csv", "replaced"),
        make_order_file("order_data_1.html", "first by name", NEW),
        make_order_file("order_data_1.json", "last by name", NEW),
        ("order_data_1.parquet", NEW, b"cut off"),
        make_order_file("order_data_2.csv", "as new as its source"),
        make_order_file("order_data_2.json", "skipped"),
        make_order_file("order_data_3.csv", "left by a broken source"),
        ("order_data_3.html", NEW, b"<p>no table</p>"),
        ("order_data_4.csv", OLD, b"order_id\na,b\n"),
        ("order_data_5.xlsx", OLD, b"filler"),
    ]
    append_raw_rows(tmp_path, "landing_files", files)
    orders_df = ingest_mixed_format_orders(spark, tmp_path, tmp_path / "out").drop(
        "csv_path"
    )
    order_ids = [
        *ENCODERS,
        "last by name",
        "as new as its source",
        "left by a broken source",
    ]
    valid_rows = [
        (order_id, 'a "b", <é>', date(2022, 3, 1), 3, False) for order_id in order_ids
    ]
    assert_rows_equal(orders_df, [*valid_rows, (None, None, None, None, True)])
    broken_paths = pq.read_table(tmp_path / "out/broken_files")["file_path"].to_pylist()
    assert sorted(broken_paths) == [
        "order_data_1.parquet",
        "order_data_3.html",
        "order_data_5.xlsx",
    ]


def test_import_matches_conversion_followed_by_csv_scan(spark, tmp_path):
    input_dir = sample_dir("sf0.01")
    files_by_path = {
        f["file_path"]: f
        for f in read_raw_table(input_dir, "landing_files").to_pylist()
    }
    convert_landing_files(spark, input_dir, tmp_path)
    for path in get_file_mtimes(tmp_path / "converted"):
        relative_path = str(path.relative_to(tmp_path / "converted"))
        files_by_path[relative_path] = (relative_path, NEW, path.read_bytes())
    append_raw_rows(tmp_path / "as_csv", "landing_files", files_by_path.values())
    scanned_df = scan_order_csv_files(spark, tmp_path / "as_csv").drop(
        "file_path", "is_malformed"
    )
    row_counts = dict(
        import_landing_files(spark, input_dir, tmp_path / "raw").collect()
    )
    assert_rows_equal(
        read_raw_table(tmp_path / "raw", "raw_orders"), scanned_df.toArrow()
    )
    products = read_raw_table(tmp_path / "raw", "raw_products")
    assert (
        len(to_multiset(products, "row_no"))
        == products.num_rows
        == row_counts["raw_products"]
        > 0
    )
    assert row_counts["raw_staff"] == 0


def test_feeds_round_trip_through_department_files(spark, tmp_path):
    columns = ["order_id", "price", "quantity"]
    prices = (
        read_raw_table(sample_dir("sf0.001"), "raw_line_prices")
        .select(columns)
        .to_pylist()
    )
    # Normalize whitespace, since HTML does not preserve it.
    prices = [
        [" ".join((cell or "").split()) or None for cell in row.values()]
        for row in prices
    ]
    rows_by_file = {
        "0.csv": prices[:900],
        "1.csv": [*prices[:300], ['a "b"\nc', "1,5", None]],
        "2.parquet": prices[900:],
        "3.html": prices[:90],
        "4.json": prices[:9],
    }
    contents = {
        f"Sales [a+b]/line_item_data_prices{name}": ENCODERS[name.split(".")[1]](
            columns, rows
        )
        for name, rows in rows_by_file.items()
    }
    contents["Sales [a+b]/line_item_data_prices0.csv"] += b"a record,too short\r\n"
    campaign_lines = ["\tcampaign_id", *(f'{i}\tC1\t"a, ""b' for i in range(999))]
    contents |= {
        "Marketing/campaign_data.csv": "\r\n".join(campaign_lines).encode(),
        "Marketing/campaign_data_2.csv": b'a small, "file\r\n',
        "Customers/user_data.json": as_json(["user_id"], [["U1"], ["U2"]]),
        "Customers/user_job.csv": as_csv(
            ["", "job_title"], [["0", "Cook"], ["1", "Pilot"]]
        ),
    }
    write_files(tmp_path / "in", contents)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8000")
    import_department_files(
        session, tmp_path / "in", tmp_path / "raw", large_bytes=4000
    )

    imported_df = read_raw(spark, tmp_path / "raw", "raw_line_prices").orderBy(
        "source_file", "row_no"
    )
    rows_by_file["0.csv"] = [*rows_by_file["0.csv"], [None] * 3]
    expected = [
        (row_no, *row)
        for rows in rows_by_file.values()
        for row_no, row in enumerate(rows)
    ]
    assert [tuple(row)[1:] for row in imported_df.collect()] == expected
    lines = read_raw_table(tmp_path / "raw", "raw_campaign_lines").sort_by("row_no")
    assert lines["line_text"].to_pylist() == [*campaign_lines, 'a small, "file']
    users_df = read_raw(spark, tmp_path / "raw", "raw_user_files").where("row_no = 1")
    expected = [("user_data.csv", "U2", None), ("user_job.csv", None, "Pilot")]
    assert_rows_equal(users_df.select("source_file", "user_id", "job_title"), expected)


def test_import_is_independent_of_large_file_threshold(spark, tmp_path):
    rows = [[f"o{i}", "é\ru", "3days", "2022-03-01"] for i in range(CHUNK_ROWS + 7)]
    typed_parquet = io.BytesIO()
    columns = [[1e21, 0.1] * 9, [b"\xff", None] * 9, [[1], []] * 9, [OLD, NEW] * 9]
    pq.write_table(pa.table(columns, names=HEADER), typed_parquet, row_group_size=4)
    contents = {
        "order_data_long.csv": b"\xef\xbb\xbf\n" + as_csv(HEADER, rows),
        "order_data_quoted.csv": as_csv(HEADER, [["a\nb,c\n" * 99, "u", "1", "x"]] * 9),
        "order_data_typed.parquet": typed_parquet.getvalue(),
        "order_data_page.html": as_html(HEADER, rows[:99]),
        "order_data_invalid.csv": as_csv(HEADER, rows) + b"o\xff2,u,1,x\n",
        "order_data_cut.parquet": as_parquet(HEADER, rows[:999])[:-9],
    }
    write_files(tmp_path / "in", contents)
    results = []
    for large_bytes in (1000, 10**9):
        raw_dir = tmp_path / f"raw-{large_bytes}"
        import_department_files(spark, tmp_path / "in", raw_dir, large_bytes)
        broken_files = to_multiset(pq.read_table(raw_dir / "broken_files"))
        results.append(
            (to_multiset(read_raw_table(raw_dir, "raw_orders")), broken_files)
        )
    assert results[0] == results[1]
    assert {path for path, _ in broken_files} == {
        "order_data_cut.parquet",
        "order_data_invalid.csv",
    }
    assert len(results[0][0]) == len(rows) + 9 + 18 + 99
    assert ("order_data_long.csv", len(rows) - 1, *rows[-1]) in results[0][0]


def test_builds_facts_from_department_files_end_to_end(spark, tmp_path):
    order_date = "2022-03-01"
    creation_date = "2020-01-01"
    tables = {
        "ops/order_data_1.html": (
            HEADER,
            [["a", "U1", "3days", order_date], ["b", "U9", "5 days", order_date]],
        ),
        "ops/line_item_data_products1.parquet": (
            ["order_id", "product_id", "product_name"],
            [["a", "P2", "Saw"], ["a", "P1", "Pin"], ["b", "P1", "Pin"]],
        ),
        "ops/line_item_data_prices1.csv": (
            ["order_id", "price", "quantity"],
            [
                ["a", "1.50", "4pcs"],
                ["a", "20.00", "2px"],
                ["b", "1.25", "1"],
                ["b", "9", "1"],
            ],
        ),
        "ops/order_delays.json": (["order_id", "delay in days"], [["b", "2"]]),
        "ent/order_with_merchant_data1.csv": (
            ["order_id", "merchant_id", "staff_id"],
            [["a", "M1", "STAFF00001"]],
        ),
        "ent/merchant_data.html": (
            ["merchant_id", "name", "creation_date"],
            [["M1", "Mart", creation_date]],
        ),
        "ent/staff_data.json": (
            ["staff_id", "name", "job_level", "creation_date"],
            [["STAFF1", "Sam", "entry", creation_date]],
        ),
        "mkt/transactional_campaign_data.csv": (
            ["transaction_date", "campaign_id", "order_id", "availed"],
            [[order_date, "C1", "a", "1"]],
        ),
        "biz/product_list.csv": (
            ["product_id", "product_name", "product_type", "price"],
            [["P1", "Pin", "tools", "1.50"]],
        ),
        "crm/user_data.json": (
            ["user_id", "name", "creation_date"],
            [["U1", "Uli", creation_date]],
        ),
    }
    contents = {
        path: ENCODERS[path.split(".")[1]](*table) for path, table in tables.items()
    }
    write_files(tmp_path / "in", contents)
    with pytest.raises(FileNotFoundError, match="raw_campaign_lines"):
        warehouse_from_department_files(spark, tmp_path / "in", tmp_path / "out")

    campaigns = b"\tid\tname\tdescription\tdiscount\n0\tC1\tSpring\tSale\t10%\n"
    truncated_path = "ops/order_data_2.json"
    write_files(
        tmp_path / "in", {"mkt/campaign_data.csv": campaigns, truncated_path: b"[{"}
    )
    orders_df = warehouse_from_department_files(
        spark, tmp_path / "in", tmp_path / "out"
    )
    order_a = (
        "a",
        "U1",
        1,
        "M1",
        1,
        "STAFF00001",
        1,
        20220301,
        Decimal("46.00"),
        3,
        None,
    )
    order_b = (
        "b",
        "U9",
        1,
        "UNKNOWN",
        0,
        "UNKNOWN",
        0,
        20220301,
        Decimal("1.25"),
        5,
        2,
    )
    assert_rows_equal(
        orders_df,
        [(*order_a, "C1", 1, 10, Decimal("4.60")), (*order_b, "N/A", 0, None, 0)],
    )
    assert_rows_equal(
        pq.read_table(tmp_path / "out/raw/broken_files").select([0]),
        [(truncated_path,)],
    )
