"""Detect hot keys and salt joins to mitigate data skew."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    explode,
    grouping,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

# Approximate row count at which a key is split across several tasks. Defaults to half the average
# row count of a shuffle partition, with MIN_HOT_ROWS as a lower bound.
HOT_ROWS_SETTING = "spark.starloom.hotKeyRows"
MIN_HOT_ROWS = 50_000

# Tables up to this size fit in a single task, so hot key detection is skipped.
SMALL_BYTES_SETTING = "spark.starloom.smallTableBytes"
DEFAULT_SMALL_BYTES = 2 * 1024**2

# At most two keys per shuffle partition can each fill half a partition, so detection collects that
# many candidates. This is the lower bound on that limit.
_MIN_HOT_KEY_LIMIT = 1000

SALT_COLUMN = "_salt"

# Salts are hashed to partitions, so an even distribution needs several salts per partition.
_SALTS_PER_PARTITION = 8
_MAX_SALTS = 4096

# Size estimates come from compressed files; in-memory data is larger by roughly this factor.
_COMPRESSION_RATIO = 8

_SAMPLE_ROWS_PER_HOT_KEY = 20
_TARGET_PARTITION_BYTES = 8 * 1024**2

_Transform = Callable[[DataFrame], DataFrame]


class HotKeys:
    """Key values that have too many rows for a single task.

    Hot keys only affect how work is distributed, never the result. Detection is lazy, so a
    broadcast join does not incur its cost.
    """

    def __init__(self, detect: Callable[[], Iterable]):
        self._search = detect

    @cached_property
    def values(self) -> list:
        """The distinct hot key values, which may include null."""
        return list(dict.fromkeys(self._search()))

    def include(self, key: str) -> Column:
        """Return a boolean column that is true where column `key` holds a hot value."""
        is_hot_value = col(key).isin(
            [value for value in self.values if value is not None]
        )
        return when(isnull(key), None in self.values).otherwise(is_hot_value)

    def __bool__(self) -> bool:
        return bool(self.values)

    def __or__(self, other: HotKeys) -> HotKeys:
        return HotKeys(lambda: self.values + other.values)


NO_HOT_KEYS = HotKeys(list)
NULL_HOT_KEY = HotKeys(lambda: [None])


def detect_hot_keys(
    rows: DataFrame, key: str, prepare: _Transform = lambda df: df
) -> HotKeys:
    """Lazily detect the hot values of `key` by sampling.

    `prepare` is applied to the sample before counting, so expensive steps skip unsampled rows.
    """
    return HotKeys(lambda: _sample_hot_keys(rows, key, prepare))


def fits_broadcast(rows: DataFrame, more_bytes: int = 0) -> bool:
    """Check whether the estimated uncompressed size plus `more_bytes` fits the broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) * _COMPRESSION_RATIO + more_bytes <= threshold


def repartition_for_parallelism(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition into small partitions across all cores ahead of a compute-heavy step."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        estimate_size_bytes(rows) // _TARGET_PARTITION_BYTES,
        _get_shuffle_partitions(rows),
    )
    return rows.repartition(max(num_cores, num_partitions), *keys)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot_left: HotKeys | None = None,
    hot_right: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Perform an inner or left equi-join, salting hot keys to split their rows across tasks.

    A hot key's rows are distributed over many salts, and the matching rows on the other side are
    replicated for each salt. AQE can't do this when one side was just grouped by the same key.
    Hot keys are values of the first join column. `hot_left` is detected from `left` if omitted;
    `hot_right` must have been detected from `right` itself.
    """
    on = [on] if isinstance(on, str) else list(on)
    key = on[0]
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is 'inner' or 'left', not {how!r}")
    if how == "left" and hot_right is not NO_HOT_KEYS and len(on) > 1:
        raise ValueError(
            "a left join can spread its right side only on a single column"
        )
    if hot_left is None:
        hot_left = detect_hot_keys(left, key)
    if not hot_right and fits_broadcast(right):
        return left.join(broadcast(right), on, how)
    if not hot_right and not hot_left:
        return left.join(right, on, how)
    hot_right_only = HotKeys(lambda: set(hot_right.values) - {None, *hot_left.values})
    left = with_salt(left, key, dealt=hot_left, copied=hot_right_only)
    right = with_salt(right, key, dealt=hot_right_only, copied=hot_left).withColumn(
        "_met", lit(True)
    )
    # Force a sort-merge join: a broadcast would put all rows of a hot right key back in one task.
    joined_df = left.join(
        right.hint("merge") if hot_right_only else right, [*on, SALT_COLUMN], how
    )
    # Drop replicated left rows with no match for their salt: their matches have other salts.
    return joined_df.where(col("_met") | ~hot_right_only.include(key)).drop(
        SALT_COLUMN, "_met"
    )


def with_salt(
    rows: DataFrame,
    key: str,
    dealt: HotKeys = NO_HOT_KEYS,
    copied: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Add `SALT_COLUMN`: a hashed salt for `dealt` keys, a row per salt for `copied` keys, else 0."""
    num_salts = min(_SALTS_PER_PARTITION * _get_shuffle_partitions(rows), _MAX_SALTS)
    # The partition id separates identical rows and, unlike a random salt, is stable on task retry.
    row_salt = pmod(F.hash(*rows.columns, spark_partition_id()), lit(num_salts))
    rows = rows.withColumn(SALT_COLUMN, when(dealt.include(key), row_salt).otherwise(0))
    if copied:
        all_salts = when(copied.include(key), sequence(lit(0), lit(num_salts - 1)))
        rows = rows.withColumn(
            SALT_COLUMN, explode(all_salts.otherwise(array(SALT_COLUMN)))
        )
    return rows


def _sample_hot_keys(rows: DataFrame, key: str, prepare: _Transform) -> list:
    conf = rows.sparkSession.conf
    if estimate_size_bytes(rows) <= int(
        conf.get(SMALL_BYTES_SETTING, str(DEFAULT_SMALL_BYTES))
    ):
        return []
    configured_threshold = conf.get(HOT_ROWS_SETTING, None)
    row_threshold = int(configured_threshold or MIN_HOT_ROWS)
    sample_threshold = min(row_threshold, _SAMPLE_ROWS_PER_HOT_KEY)
    sample_df = prepare(rows.sample(sample_threshold / row_threshold, seed=0))
    counts_df = sample_df.rollup(key).agg(
        count("*").alias("hits"), grouping(key).alias("is_total")
    )
    key_limit = max(2 * _get_shuffle_partitions(rows), _MIN_HOT_KEY_LIMIT)
    # The first row is the rollup's grand total, i.e. the sample size.
    top_rows = counts_df.orderBy(desc("is_total"), desc("hits"), key).take(
        1 + key_limit
    )
    if top_rows and not configured_threshold:
        sample_threshold = max(
            sample_threshold, top_rows[0].hits / (2 * _get_shuffle_partitions(rows))
        )
    return [row[key] for row in top_rows[1:] if row.hits >= sample_threshold]


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the Spark optimizer's size estimate, which is based on file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
