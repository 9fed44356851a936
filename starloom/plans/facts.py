"""Build the line, order and campaign fact tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    nvl2,
    when,
    zeroifnull,
)

from starloom.cleaning.feeds import CleanFeeds
from starloom.concurrency import run_concurrently
from starloom.functions.dates import key_to_date
from starloom.functions.money import (
    AMOUNT_TYPE,
    percent_of,
    multiply_by_counts,
    total,
    total_if,
)
from starloom.operators.matching import join_best_match
from starloom.operators.portions import PARTITION_COLUMN, MonthPartitioner
from starloom.operators.skew import (
    NO_HOT_KEYS,
    NULL_HOT_KEY,
    HotKeys,
    fits_broadcast,
    detect_hot_keys,
    salted_join,
)
from starloom.operators.versions import join_version_as_of
from starloom.plans.dimensions import NO_CAMPAIGN, UNKNOWN, VERSIONED_FEEDS
from starloom.sources.tables import materialize

# Grain of the order fact: the columns that line items are grouped by.
ORDER_GRAIN = [
    "order_id",
    *(
        f"{entity}_{suffix}"
        for entity in VERSIONED_FEEDS
        for suffix in ("key", "id", "version")
    ),
    "date_key",
]

# An order's lines are colocated in chunks of up to this many rows to improve compression.
_LINES_PER_RUN = 16

# Columns that the order fact takes from each feed that can have multiple rows per order.
_ORDER_DETAILS = {
    "orders": ["estimated_arrival_days"],
    "order_delays": ["delay_in_days"],
    "order_campaigns": ["campaign_id", "availed"],
}


def resolve_member_version(
    df: DataFrame,
    history_df: DataFrame,
    entity: str,
    columns: Mapping[str, str],
    hot_keys: HotKeys,
) -> DataFrame:
    """Join each row to the `entity` version effective on its `date_key` and add `columns`.

    Also adds `<entity>_version`. Null or unmatched ids map to the unknown member, version 0.
    """
    lookup_columns = {**columns, f"{entity}_version": "version_no"}
    joined_df = join_version_as_of(
        df, history_df, f"{entity}_id", key_to_date(), lookup_columns, hot_keys
    )
    return _fill_unknown_member(joined_df, entity)


def build_line_fact(
    source_df: DataFrame, dimensions: Mapping[str, DataFrame], dim_product: DataFrame
) -> DataFrame:
    """Build the line fact by adding dimension keys to the persisted source lines.

    `dimensions` holds the user, merchant and staff dimensions by entity name. Products are matched
    on id and name, falling back to the latest product with the same id.

    If the dimensions can be broadcast, they are joined without shuffling the lines. Otherwise members
    are looked up once per id and date, and products once per id and name. The member joins reuse the
    shuffle that partitions lines by month, so lines are shuffled at most twice, including the write.
    """
    if all(map(fits_broadcast, dimensions.values())):
        return _with_sold_product(
            _with_member_keys(source_df, dimensions), source_df, dim_product
        )
    partitioner = MonthPartitioner(
        source_df, "order_id", expr(f"line_number div {_LINES_PER_RUN}")
    )

    def build_key_lookup(entity: str) -> DataFrame:
        # No hot keys here: each member has one row per date and partition, regardless of line count.
        member_dates_df = (
            partitioner.label(source_df)
            .select(PARTITION_COLUMN, f"{entity}_id", "date_key")
            .distinct()
        )
        lookup_df = lookup_dimension_key(
            member_dates_df, dimensions[entity], entity, NO_HOT_KEYS
        )
        return partitioner.arrange(lookup_df.where(f"{entity}_version > 0"))

    lookups = run_concurrently(
        source_df.sparkSession, [partial(build_key_lookup, name) for name in dimensions]
    )
    lines_df = _partition_lines(
        _with_sold_product(source_df, source_df, dim_product), partitioner, dim_product
    )
    for entity, lookup_df in zip(dimensions, lookups):
        key_col = f"{entity}_key"
        join_keys = [PARTITION_COLUMN, f"{entity}_id", "date_key"]
        lines_df = lines_df.join(lookup_df.hint("shuffle_hash"), join_keys, "left")
        lines_df = _fill_unknown_member(lines_df, entity).withColumn(
            key_col, zeroifnull(key_col)
        )
    return lines_df


def lookup_dimension_key(
    df: DataFrame, dimension_df: DataFrame, entity: str, hot_keys: HotKeys
) -> DataFrame:
    """Add a persisted dimension's surrogate key via `resolve_member_version`, or 0 if unknown."""
    key_col = f"{entity}_key"
    resolved_df = resolve_member_version(
        df, dimension_df, entity, {key_col: key_col}, hot_keys
    )
    return resolved_df.withColumn(key_col, zeroifnull(key_col))


def deduplicate_with_counts(
    feeds: CleanFeeds, feed: str, columns: Sequence[str]
) -> DataFrame:
    """Deduplicate a feed by `order_id` and `columns`, adding the row count as `<feed>_rows`."""
    df = feeds.clean(feed).selectExpr("order_id", *columns)
    if not feeds.hot(feed):
        # Nearly every row is unique, so share one shuffle between the aggregation and the join.
        df = df.repartition("order_id")
    return df.groupBy(*df.columns).agg(count("*").alias(f"{feed}_rows"))


def build_order_fact(
    lines_df: DataFrame,
    feeds: CleanFeeds,
    dim_campaign: DataFrame,
    line_hot_keys: HotKeys,
) -> DataFrame:
    """Aggregate lines by order and add the arrival estimate, delay, campaign and discount.

    The order-level feeds aren't unique by order, and every combination of their rows counts.
    Duplicates are collapsed into counts that multiply the amount, so they cause no join fan-out.

    The aggregation and all joins share one shuffle by order id. Orders that are hot in
    `line_hot_keys` or in any of the feeds use two-phase aggregation and salted joins instead.
    """
    grain = [column for column in ORDER_GRAIN if column in lines_df.columns]
    details = {
        feed: deduplicate_with_counts(feeds, feed, columns)
        for feed, columns in _ORDER_DETAILS.items()
    }
    hot_keys = reduce(or_, map(feeds.hot, details), line_hot_keys)
    is_hot = hot_keys.include("order_id")
    line_total = F.sum("line_amount").alias("line_total")

    orders_df = (
        lines_df.where(~is_hot).repartition("order_id").groupBy(*grain).agg(line_total)
    )
    for detail_df in details.values():
        orders_df = orders_df.join(detail_df.where(~is_hot), "order_id", "left")
    if hot_keys:
        hot_orders_df = lines_df.where(is_hot).groupBy(*grain).agg(line_total)
        hot_left = feeds.hot("orders")
        for feed, detail_df in details.items():
            hot_detail_df = detail_df.where(is_hot)
            hot_orders_df = salted_join(
                hot_orders_df,
                hot_detail_df,
                "order_id",
                "left",
                hot_left,
                feeds.hot(feed),
            )
            hot_left |= feeds.hot(feed)
        orders_df = orders_df.unionByName(hot_orders_df)
    count_cols = [f"{feed}_rows" for feed in _ORDER_DETAILS]
    amount = multiply_by_counts("line_total", *count_cols).try_cast(AMOUNT_TYPE)
    orders_df = orders_df.withColumn("order_amount", amount).drop(
        "line_total", *count_cols
    )
    # Most orders have no campaign offer, so null is the most frequent campaign id.
    campaign_hot_keys = NULL_HOT_KEY | feeds.hot("order_campaigns", "campaign_id")
    return _with_campaign(orders_df, dim_campaign, campaign_hot_keys)


def aggregate_campaign_metrics(orders_df: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate the order fact into offered and availed order counts, sales and discounts per group."""
    is_availed = expr("availed_flag = 1")
    amount_aggs = {
        "gross_amount": total("order_amount"),
        "availed_amount": total_if(is_availed, "order_amount"),
        "discount_amount": total("discount_amount"),
    }
    return (
        orders_df.groupBy(*group_cols, "order_id")
        .agg(bool_or(is_availed).alias("was_availed"), *_alias_columns(amount_aggs))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("offered_orders"),
            count_if("was_availed").alias("availed_orders"),
            *(total(name).alias(name) for name in amount_aggs),
        )
    )


def build_campaign_fact(orders_df: DataFrame) -> DataFrame:
    """Aggregate the order fact to one row per campaign and date on which it was offered."""
    campaign_orders_df = orders_df.where("campaign_key >= 0")
    return aggregate_campaign_metrics(
        campaign_orders_df, "campaign_key", "campaign_id", "date_key"
    )


def _with_member_keys(
    source_df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    df = source_df
    for entity, dimension_df in dimensions.items():
        df = lookup_dimension_key(
            df, dimension_df, entity, detect_hot_keys(source_df, f"{entity}_id")
        )
    return df


def _fill_unknown_member(df: DataFrame, entity: str) -> DataFrame:
    id_col = f"{entity}_id"
    version_col = f"{entity}_version"
    return df.withColumns(
        {
            id_col: nvl2(version_col, id_col, lit(UNKNOWN)),
            version_col: zeroifnull(version_col),
        }
    )


def _partition_lines(
    lines_df: DataFrame, partitioner: MonthPartitioner, dim_product: DataFrame
) -> DataFrame:
    """Partition lines by month. If products can be broadcast, only their keys are shuffled."""
    if not fits_broadcast(dim_product):
        return partitioner.arrange(partitioner.label(lines_df))
    unmatched_id = when(isnull("product_key"), col("product_id"))
    pruned_df = lines_df.withColumn("keyless_id", unmatched_id).drop(
        "product_id", "product_name"
    )
    products_df = broadcast(
        dim_product.select("product_key", "product_id", "product_name")
    )
    joined_df = partitioner.arrange(partitioner.label(pruned_df)).join(
        products_df, "product_key", "left"
    )
    return joined_df.withColumn(
        "product_id", coalesce("product_id", "keyless_id")
    ).drop("keyless_id")


def _with_sold_product(
    lines_df: DataFrame, source_df: DataFrame, dim_product: DataFrame
) -> DataFrame:
    hot_keys = detect_hot_keys(source_df, "product_id")
    if fits_broadcast(dim_product):
        return _with_product(lines_df, dim_product, hot_keys)
    sold_products_df = source_df.selectExpr(
        "product_id", "product_name", "product_name AS sold_name"
    ).distinct()
    lookup_df = materialize(_with_product(sold_products_df, dim_product, NO_HOT_KEYS))
    lines_df = lines_df.withColumnRenamed("product_name", "sold_name")
    return salted_join(
        lines_df, lookup_df, ["product_id", "sold_name"], hot_left=hot_keys
    )


def _with_product(
    df: DataFrame, dim_product: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    return join_best_match(
        df,
        dim_product.withColumn("place", zeroifnull("row_no")),
        key="product_id",
        prefer="product_name",
        newest="place",
        columns={"product_key": "product_key", "product_name": "product_name"},
        hot=hot_keys,
    )


def _with_campaign(
    orders_df: DataFrame, dim_campaign: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    campaigns_df = dim_campaign.select(
        "campaign_id", "campaign_key", "discount_pct"
    ).where("campaign_key > 0")
    discount = when(
        expr("availed = 1 AND discount_pct IS NOT NULL"),
        percent_of("order_amount", "discount_pct"),
    )
    campaign_id_sql = f"""CASE WHEN campaign_id IS NULL THEN '{NO_CAMPAIGN}'
                         WHEN campaign_key IS NULL THEN '{UNKNOWN}' ELSE campaign_id END"""
    return (
        salted_join(orders_df, campaigns_df, "campaign_id", "left", hot_keys)
        .withColumns(
            {
                "campaign_key": expr(
                    "if(campaign_id IS NULL, -1, coalesce(campaign_key, 0))"
                ),
                "campaign_id": expr(campaign_id_sql),
                "availed_flag": expr("if(campaign_key IS NULL, 0, availed)"),
                "discount_amount": discount.otherwise(0).try_cast(AMOUNT_TYPE),
            }
        )
        .drop("availed")
    )


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
