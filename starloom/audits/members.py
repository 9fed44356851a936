"""Master data audits: missing members, version history issues, unpadded ids and misaligned rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    struct,
    to_date,
    when,
)

from starloom.cleaning.feeds import RawFeeds
from starloom.cleaning.members import STAFF_PREFIX, USER_FILE, USER_SIDE_FILES
from starloom.functions.text import pad_id
from starloom.operators.matching import get_latest_per_key, union_with_label
from starloom.operators.ordering import add_group_row_number
from starloom.operators.quality import normalize_text
from starloom.operators.skew import detect_hot_keys, salted_join
from starloom.operators.versions import VERSION_ORDER
from starloom.plans.dimensions import VERSIONED_FEEDS

# Maps each dimension to its (referencing feed, master feed).
MEMBER_FEEDS = {
    "user": ("orders", "users"),
    "product": ("line_products", "products"),
    "merchant": ("order_merchants", "merchants"),
    "staff": ("order_merchants", "staff"),
    "campaign": ("order_campaigns", "campaigns"),
}


def late_arriving_members(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find referenced ids with no clean master row, flagging those whose rows were rejected."""
    feeds = RawFeeds(spark, input_dir)
    orphan_dfs = {
        dimension: _find_orphan_references(feeds, dimension)
        for dimension in MEMBER_FEEDS
    }
    return (
        union_with_label("dimension", orphan_dfs)
        .groupBy("dimension", "member_id")
        .agg(
            count("*").alias("used_rows"),
            count_distinct("order_id").alias("used_orders"),
            bool_or("is_rejected").alias("only_in_issues"),
        )
    )


def version_history_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find dimension members with same-day, same-timestamp or out-of-order versions."""
    feeds = RawFeeds(spark, input_dir)
    issue_dfs = {
        dimension: _count_history_issues(feeds, dimension)
        for dimension in VERSIONED_FEEDS
    }
    return union_with_label("dimension", issue_dfs)


def staff_id_padding_repair(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find orders with an unmatched staff id and retry the lookup with the id zero-padded."""
    feeds = RawFeeds(spark, input_dir)
    staff_df = feeds.clean("staff").selectExpr(
        "staff_id padded_id", "name staff_name", *VERSION_ORDER
    )
    latest_staff_df = get_latest_per_key(staff_df, ["padded_id"], VERSION_ORDER)

    def add_padded_id(assignments_df: DataFrame) -> DataFrame:
        return assignments_df.withColumn("padded_id", pad_id("staff_id", STAFF_PREFIX))

    hot_keys = detect_hot_keys(feeds.raw("order_merchants"), "padded_id", add_padded_id)
    joined_df = salted_join(
        add_padded_id(feeds.clean("order_merchants")),
        latest_staff_df,
        "padded_id",
        "left",
        hot_keys,
    )
    # Master ids are always padded, so an id that changes when padded can't match as delivered.
    return joined_df.where("staff_name IS NULL OR padded_id != staff_id").selectExpr(
        "order_id",
        "staff_id",
        "padded_id",
        "staff_name IS NOT NULL AS is_recovered",
        "staff_name",
    )


def user_alignment_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find row positions where the job or card file is misaligned with the user file."""
    raw_df = RawFeeds(spark, input_dir).raw("users")
    users_df = normalize_text(raw_df, ["user_id", "name"]).where(
        col("source_file").isin(USER_FILE, *USER_SIDE_FILES)
    )

    def get_user_from_file(file_name: str) -> Column:
        return F.max(when(col("source_file") == file_name, struct("user_id", "name")))

    side_structs = [
        struct(
            lit(side_file).alias("side_file"),
            get_user_from_file(side_file).alias("side"),
        )
        for side_file in USER_SIDE_FILES
    ]
    return (
        users_df.groupBy("row_no")
        .agg(
            get_user_from_file(USER_FILE).alias("main"),
            array(*side_structs).alias("sides"),
        )
        .select("row_no", "main", inline("sides"))
        .selectExpr(
            "side_file",
            "row_no",
            """CASE WHEN side IS NULL AND main IS NOT NULL THEN 'no_side_row'
                    WHEN main IS NULL AND side IS NOT NULL THEN 'no_main_row'
                    WHEN main.user_id != side.user_id THEN 'other_user'
                    WHEN main.name != side.name THEN 'other_name' END AS problem""",
            "main.user_id AS main_user_id",
            "side.user_id AS side_user_id",
        )
        .where("problem IS NOT NULL")
    )


def _find_orphan_references(feeds: RawFeeds, dimension: str) -> DataFrame:
    referencing_feed, master_feed = MEMBER_FEEDS[dimension]
    join_key = f"{dimension}_id"
    references_df = feeds.clean(referencing_feed).select(join_key, "order_id").dropna()
    master_df = (
        feeds.checked(master_feed)
        .groupBy(join_key)
        .agg(bool_and("is_issue").alias("rejected"))
    )
    return (
        salted_join(
            references_df,
            master_df,
            join_key,
            "left",
            feeds.hot(referencing_feed, join_key),
        )
        .where("rejected IS NOT FALSE")
        .selectExpr(
            f"{join_key} AS member_id", "order_id", "rejected IS TRUE AS is_rejected"
        )
    )


def _count_history_issues(feeds: RawFeeds, dimension: str) -> DataFrame:
    feed = VERSIONED_FEEDS[dimension]
    key = f"{dimension}_id"
    versions_df = add_group_row_number(
        feeds.clean(feed).selectExpr(f"{key} AS member_id", *VERSION_ORDER),
        ["member_id"],
        VERSION_ORDER,
        "version_no",
        previous=VERSION_ORDER,
        hot=feeds.hot(feed, key),
    )
    is_same_day = to_date("creation_date") == to_date("previous_creation_date")
    return (
        versions_df.groupBy("member_id")
        .agg(
            count("*").alias("versions"),
            count_if(is_same_day).alias("same_day_versions"),
            expr(
                "count_if(creation_date = previous_creation_date) AS same_instant_versions"
            ),
            expr("count_if(row_no < previous_row_no) AS out_of_order_versions"),
            to_date(F.min("creation_date")).alias("first_day"),
            to_date(F.max("creation_date")).alias("last_day"),
        )
        .where("same_day_versions > 0 OR out_of_order_versions > 0")
    )
