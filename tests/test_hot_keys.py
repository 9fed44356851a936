"""Query plans for large, skewed tables return the same rows as the default plans."""

from datetime import date
from decimal import Decimal

import pytest

from starloom.catalog import JOBS
from starloom.cleaning.feeds import RawFeeds
from starloom.models.demand import daily_demand
from starloom.plans.star import open_star_schema
from tests.support import assert_rows_equal, append_raw_rows, submit_jobs_concurrently

SPECIFICATIONS = {
    "load_fact_orders": "order_facts",
    "sales_star_extract": "sales_star_extract",
    "staff_performance": "staff_performance",
    "build_line_item_source": "build_line_item_source",
    "upsert_order_merchants": "upsert_order_merchants",
    "catalog_price_variance": "catalog_price_variance",
    "line_pairing_audit": "line_pairing_audit",
    "late_arriving_members": "late_arriving_members",
    "order_feed_disagreements": "order_feed_disagreements",
    "staff_id_padding_repair": "staff_id_padding_repair",
    "staff_change_log": "staff_change_log",
    "version_history_audit": "version_history_audit",
    "stream_orders_with_delays": "stream_orders_with_delays",
    "stream_pair_line_items": "stream_pair_line_items",
    "product_pair_affinity": "product_pair_affinity",
    "frequent_product_sets": "frequent_product_sets",
    "stream_orders_user_lookup": "stream_orders_user_lookup",
}


@pytest.fixture(scope="module")
def results(request, spark_at_scale, feeds_dir):
    yield from submit_jobs_concurrently(
        request, lambda job: JOBS[job](spark_at_scale, feeds_dir).toArrow()
    )


def test_order_duplicates_in_every_feed_are_counted_without_join_fanout(
    spark, tmp_path
):
    duplicates, order_date = range(200), "2022-03-01"
    append_raw_rows(
        tmp_path,
        "raw_orders",
        [("f", n, "o", "U", "1day", order_date) for n in duplicates],
    )
    append_raw_rows(
        tmp_path, "raw_line_products", [("f", n, "o", "P", "Pin") for n in duplicates]
    )
    append_raw_rows(
        tmp_path, "raw_line_prices", [("f", n, "o", "0.01", "1") for n in duplicates]
    )
    append_raw_rows(tmp_path, "raw_order_delays", [("o", "2") for _ in duplicates])
    append_raw_rows(
        tmp_path,
        "raw_order_campaigns",
        [(order_date, "C", "o", "1day", "1") for _ in duplicates],
    )
    append_raw_rows(tmp_path, "raw_products", [(0, "P", "Pin", "tools", "0.01")])
    append_raw_rows(tmp_path, "raw_campaign_lines")
    # Order headers and campaign rows each fan out in both fact tables; delays only in the order fact.
    fanout_factor = len(duplicates) ** 5
    amounts = open_star_schema(spark, tmp_path).orders().select("order_amount")
    assert_rows_equal(amounts, [(Decimal("0.01") * len(duplicates) * fanout_factor,)])
    assert (
        JOBS["order_fanout_audit"](spark, tmp_path).first().amount_factor
        == fanout_factor
    )
    assert_rows_equal(
        daily_demand(RawFeeds(spark, tmp_path)), [("tools", date(2022, 3, 1), 1)]
    )
