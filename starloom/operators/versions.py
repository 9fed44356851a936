"""Type 2 slowly changing dimensions (SCD2): history building, upserts and as-of joins."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    equal_null,
    explode,
    expr,
    isnull,
    lit,
    octet_length,
    sequence,
    struct,
    to_json,
    when,
    zeroifnull,
)

from starloom.functions.dates import month_index
from starloom.operators.ordering import add_group_row_number
from starloom.operators.skew import (
    NO_HOT_KEYS,
    NULL_HOT_KEY,
    SALT_COLUMN,
    HotKeys,
    fits_broadcast,
    detect_hot_keys,
    salted_join,
    with_salt,
)
from starloom.sources.tables import materialize

VERSION_ORDER = ["creation_date", "row_no"]
HISTORY_COLUMNS = ["version_no", "effective_from", "effective_to", "is_current"]

# Members with more versions than there are days in a month are joined by month bucket.
_MAX_SHORT_HISTORY_VERSIONS = 31


def build_scd2_history(
    versions_df: DataFrame, id_col: str, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Assign a version number and an effective date range to each version of a member.

    A version ends the day before the next one starts, so a version superseded on its first day
    has an empty range. The latest version is open-ended and marked as current.
    """
    numbered_df = add_group_row_number(
        versions_df,
        [id_col],
        VERSION_ORDER,
        "version_no",
        following=["creation_date"],
        hot=hot_keys,
    )
    return numbered_df.selectExpr(
        *versions_df.columns,
        "int(version_no) AS version_no",
        "date(creation_date) AS effective_from",
        "date_sub(date(next_creation_date), 1) AS effective_to",
        "next_creation_date IS NULL AS is_current",
    )


def compute_scd2_upserts(
    existing_df: DataFrame, incoming_df: DataFrame, id_col: str
) -> DataFrame:
    """Return the rows to upsert for incoming versions, including backdated ones.

    `existing_df` holds the histories of the incoming members. The result contains new versions
    (identified by `row_no`) and existing versions whose number or date range changes. Columns
    found only in `existing_df`, such as a surrogate key, are null for new versions.
    """
    previous_df = existing_df.withColumn("_was", struct(*HISTORY_COLUMNS)).drop(
        *HISTORY_COLUMNS
    )
    new_df = incoming_df.join(existing_df.select("row_no"), "row_no", "left_anti")
    hot_keys = detect_hot_keys(incoming_df, id_col) | detect_hot_keys(
        existing_df, id_col
    )
    merged_df = build_scd2_history(
        previous_df.unionByName(new_df, allowMissingColumns=True), id_col, hot_keys
    )
    return merged_df.where(~equal_null("_was", struct(*HISTORY_COLUMNS))).select(
        existing_df.columns
    )


def join_version_as_of(
    events_df: DataFrame,
    history_df: DataFrame,
    id_col: str,
    as_of_date: Column,
    columns: Mapping[str, str],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join each event to the version of its member that was effective on `as_of_date`.

    Dates before the first version match that version, and members missing from the history yield
    nulls. `columns` maps output column names to history columns. Events are never dropped or
    duplicated, because a member's intervals cover every date exactly once.

    Joining on the member id alone would compare each event with all of that member's versions.
    Long histories are therefore bucketed by month and joined on id and month, limiting each event
    to at most one candidate per day of the month. If the history is too large to broadcast, events
    with a null id or an id in `hot_keys` (detected if omitted) are salted.
    """
    hot_keys = NULL_HOT_KEY | (
        detect_hot_keys(events_df, id_col) if hot_keys is None else hot_keys
    )
    intervals_df = _build_validity_intervals(history_df, id_col, columns)
    if not fits_broadcast(intervals_df):
        # Materialize to avoid recomputation and to get an actual size rather than an estimate.
        intervals_df = materialize(intervals_df)
    long_histories_df = _find_long_histories(intervals_df, id_col)
    replicated_bytes = long_histories_df.agg(
        zeroifnull(F.sum("_copied_bytes"))
    ).first()[0]
    can_broadcast = fits_broadcast(intervals_df, replicated_bytes)

    buckets_df = intervals_df.withColumn("_piece", lit(0))
    dated_events_df = events_df.withColumns({"_day": as_of_date, "_period": lit(0)})
    if replicated_bytes:
        long_histories_df = (
            long_histories_df if can_broadcast else materialize(long_histories_df)
        )
        months = explode(sequence(_month_bucket("_from"), _month_bucket("_to"))).alias(
            "_piece"
        )
        buckets_df = salted_join(
            intervals_df, long_histories_df, id_col, "left", NO_HOT_KEYS
        )
        buckets_df = buckets_df.select(*intervals_df.columns, months)
        dated_events_df = salted_join(
            dated_events_df, long_histories_df, id_col, "left", hot_keys
        )
        dated_events_df = dated_events_df.withColumn("_period", _month_bucket("_day"))
    buckets_df = buckets_df.withColumnRenamed(id_col, "_member")
    join_condition = (
        f"{id_col} = _member AND _period = _piece AND _day >= _from AND _day <= _to"
    )
    if can_broadcast:
        buckets_df = broadcast(buckets_df)
    else:
        dated_events_df = with_salt(dated_events_df, id_col, dealt=hot_keys)
        buckets_df = with_salt(
            buckets_df, "_member", copied=hot_keys
        ).withColumnRenamed(SALT_COLUMN, "_piece_salt")
        join_condition += f" AND {SALT_COLUMN} = _piece_salt"
    return dated_events_df.join(buckets_df, expr(join_condition), "left").selectExpr(
        *events_df.columns, *columns
    )


def classify_version_match(
    date_col: str, effective_from_col: str, unmatched_label: str
) -> Column:
    """Classify an as-of match as 'in_range', 'before_first', or `unmatched_label` if there is none."""
    return (
        when(isnull(effective_from_col), unmatched_label)
        .when(col(date_col) < col(effective_from_col), "before_first")
        .otherwise("in_range")
    )


def _build_validity_intervals(
    history_df: DataFrame, id_col: str, columns: Mapping[str, str]
) -> DataFrame:
    """Return non-empty intervals, excluding version 0, with the first and last extended to cover all dates."""
    return (
        history_df.where("version_no > 0")
        .selectExpr(
            id_col,
            "effective_from AS _start",
            "if(version_no = 1, DATE '0001-01-01', effective_from) AS _from",
            "coalesce(effective_to, DATE '9999-12-31') AS _to",
            *(f"{source} AS {name}" for name, source in columns.items()),
        )
        .where("_from <= _to")
    )


def _find_long_histories(intervals_df: DataFrame, id_col: str) -> DataFrame:
    """Return members with many versions, with the start dates of their first and last versions.

    Each month between those dates replicates a version; `_copied_bytes` bounds the added size.
    """
    num_months = month_index(F.max("_start")) - month_index(F.min("_start")) + 1
    max_row_bytes = F.max(octet_length(to_json(struct(*intervals_df.columns)))).cast(
        "long"
    )
    history_stats_df = intervals_df.groupBy(id_col).agg(
        expr("count(*) AS _versions"),
        expr("min(_start) AS _first_start"),
        expr("max(_start) AS _last_start"),
        (num_months * max_row_bytes).alias("_copied_bytes"),
    )
    return history_stats_df.where(f"_versions > {_MAX_SHORT_HISTORY_VERSIONS}")


def _month_bucket(date_col: str) -> Column:
    """Return the month index of `date_col` clamped to a long history's range, or 0 for a short one."""
    clamped_date = expr(
        f"if(_versions IS NULL, NULL, least(greatest({date_col}, _first_start), _last_start))"
    )
    return zeroifnull(month_index(clamped_date))
