"""Update order totals incrementally as product rows and price rows arrive independently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.cleaning.feeds import FEEDS, RawFeeds
from starloom.operators.matching import union_all
from starloom.operators.skew import HotKeys
from starloom.plans.lines import (
    count_product_rows,
    detect_hot_line_orders,
    summarise_pairing,
)
from starloom.sources.batches import UpsertTable
from starloom.sources.files import resolve_output_folder
from starloom.sources.raw import stream_raw
from starloom.streaming.history import run_with_history


def stream_pair_line_items(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each order's row counts and the total amount of its paired line items.

    A late-arriving row can change which prices are paired, so all rows are retained, sorted by
    `order_id`. Each micro-batch recomputes only the orders it affects.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/streams/paired_orders"
    products_df, prices_df = (
        FEEDS[feed].clean(stream_raw(spark, input_dir, FEEDS[feed].raw_table))
        for feed in ("line_products", "line_prices")
    )
    # Product rows only need `order_id`; after the union, a null `unit_price` identifies them.
    stream_df = union_all([prices_df, products_df.select("order_id")])
    totals_table = UpsertTable(
        spark,
        f"{folder}/orders",
        """order_id string, product_rows bigint, price_rows bigint, paired_rows bigint,
        order_amount decimal(38,2), is_balanced boolean""",
        key=["order_id"],
    )

    def write_batch(history_df: DataFrame, hot_keys: HotKeys, batch_id: int) -> None:
        summary_df = summarise_pairing(
            history_df.where("unit_price IS NOT NULL"),
            count_product_rows(history_df.where("unit_price IS NULL")),
            hot_keys,
        )
        updates_df = summary_df.selectExpr(
            "*",
            "paired_amount AS order_amount",
            "product_rows = price_rows AS is_balanced",
        )
        totals_table.upsert(updates_df, batch_id)

    run_with_history(
        stream_df,
        "order_id",
        folder,
        detect_hot_line_orders(RawFeeds(spark, input_dir)),
        write_batch,
    )
    return totals_table.read()
