"""Test fact tables and reports on small synthetic datasets against hand-calculated results."""

from datetime import date
from decimal import Decimal

from starloom.catalog import JOBS
from starloom.sources.raw import RAW_SCHEMAS
from tests.support import assert_rows_equal, append_raw_rows

DAY = "2022-03-01"


def write_order_fixtures(data_dir, orders, **extra_tables):
    """Write single-line-item orders (id, user, date, price) and any extra raw tables."""
    indexed_orders = list(enumerate(orders))
    tables = {
        "raw_orders": [
            ("f", n, *order[:2], "3days", order[2]) for n, order in indexed_orders
        ],
        "raw_line_products": [
            ("f", n, order[0], "P", "Pin") for n, order in indexed_orders
        ],
        "raw_line_prices": [
            ("f", n, order[0], order[3], "1") for n, order in indexed_orders
        ],
        **extra_tables,
    }
    for table in RAW_SCHEMAS:
        append_raw_rows(data_dir, table, tables.get(table, []))
    return str(data_dir)


def test_fact_orders_applies_campaign_rules(spark, tmp_path):
    offers = {
        "used": ("C10", "1"),
        "declined": ("C10", "0"),
        "unlisted": ("C99", "1"),
        "blank": ("NaN", "1"),
        "no rate": ("C0", "1"),
    }
    data_dir = write_order_fixtures(
        tmp_path,
        [(order, "U", DAY, "10.25") for order in (*offers, "no offer")],
        raw_order_campaigns=[
            (DAY, c, order, "3days", used) for order, (c, used) in offers.items()
        ],
        raw_campaign_lines=enumerate(
            ["header", "0\tC10\tTen\t\t10%", "1\tC0\tAsk\t\tin store"]
        ),
    )
    columns = (
        "order_id",
        "campaign_id",
        "sign(campaign_key)",
        "availed_flag",
        "discount_pct",
    )
    expected = [
        ("used", "C10", 1, 1, 10, Decimal("1.03")),
        ("declined", "C10", 1, 0, 10, 0),
        ("unlisted", "UNKNOWN", 0, 0, None, 0),
        ("blank", "N/A", -1, 0, None, 0),
        ("no rate", "C0", 1, 1, None, 0),
        ("no offer", "N/A", -1, 0, None, 0),
    ]
    orders_df = JOBS["load_fact_orders"](spark, data_dir)
    assert_rows_equal(orders_df.selectExpr(*columns, "discount_amount"), expected)


def test_growth_is_null_when_comparison_month_is_missing(spark, tmp_path):
    orders = [
        ("a", "U", "2021-12-31", "100"),
        ("b", "U", "2022-01-01", "100"),
        ("c", "U", "2022-01-31", "50"),
        ("d", "V", "2022-03-15", "30"),
        ("e", "V", "2023-01-10", "75"),
    ]
    expected = [
        (202112, 1, 1, 100, 0, 100, 100, None, None),
        (202201, 2, 1, 150, 0, 150, 75, 0.5, None),
        (202203, 1, 1, 30, 0, 30, 30, None, None),
        (202301, 1, 1, 75, 0, 75, 75, None, -0.5),
    ]
    assert_rows_equal(
        JOBS["executive_monthly_kpis"](spark, write_order_fixtures(tmp_path, orders)),
        expected,
    )


def test_delay_percentiles_use_nearest_rank(spark, tmp_path):
    delays = {
        2021: [-1, 0, 1, 2, 3, 4, 5, 6, 7, 73, None],
        2022: range(11),
        2023: [None],
    }
    orders = {
        f"{year}/{delay}": (year, delay)
        for year, days in delays.items()
        for delay in days
    }
    data_dir = write_order_fixtures(
        tmp_path,
        [(order, "U", f"{year}-05-05", "1") for order, (year, _) in orders.items()],
        raw_order_delays=[(order, str(delay)) for order, (_, delay) in orders.items()],
    )
    expected = [
        (2021, 3, 11, 10, 8, 10, 3, 7),
        (2022, 3, 11, 11, 10, 5, 5, 9),
        (2023, 3, 1, 0, 0, None, None, None),
    ]
    assert_rows_equal(JOBS["order_delay_summary"](spark, data_dir), expected)


def test_snapshot_uses_latest_user_version_as_of_month_end(spark, tmp_path):
    versions = [
        ("old", "2019-01-01", "basic"),
        ("old", "2021-01-31 23:59:59", "premium"),
        ("new", "2021-01-05", "premium"),
        ("new", "2021-01-20", "basic"),
        ("new", "2021-02-10", "premium"),
        ("new", "2021-02-10", "basic"),
        ("untyped", "2021-02-01", None),
    ]
    raw_user_rows = [
        {"source_file": source_file, "row_no": n, "name": "N"}
        | dict(zip(("user_id", "creation_date", "user_type"), version))
        for n, version in enumerate(versions)
        for source_file in ("user_data.csv", "user_job.csv", "user_credit_card.csv")
    ]
    january = date(2021, 1, 31)
    february = date(2021, 2, 28)
    expected = [
        (january, "premium", 1, 0, 1),
        (january, "basic", 1, 1, 0),
        (february, "premium", 1, 0, 0),
        (february, "basic", 1, 0, 0),
        (february, "UNKNOWN", 1, 1, 0),
    ]
    snapshots_df = JOBS["user_month_end_snapshots"](
        spark, write_order_fixtures(tmp_path, [], raw_user_files=raw_user_rows)
    )
    assert_rows_equal(snapshots_df.where("snapshot_date < '2021-03-01'"), expected)
    assert snapshots_df.count() == 2 + 35 * 3
