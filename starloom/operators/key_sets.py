"""Filter a large table by a set of keys without shuffling the whole table."""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    isnull,
    lit,
    pmod,
    shiftright,
)

from starloom.operators.skew import (
    HotKeys,
    fits_broadcast,
    detect_hot_keys,
    salted_join,
)
from starloom.sources.tables import materialize

# The Bloom filter uses 64-bit words. Capping it only sends more false positives to the exact join.
_KEYS_PER_WORD = 6
_MAX_WORDS = 1 << 20
_BITS_PER_KEY = 4


class KeySet:
    """A set of lookup keys, backed by one column of a materialized DataFrame.

    Small sets are broadcast directly. For large sets a Bloom filter is broadcast instead, and only
    the rows that pass it are shuffled for an exact join.
    """

    def __init__(self, materialized_df: DataFrame, key: str):
        self._stored = materialized_df
        self._key = key

    def candidates(self, df: DataFrame, key_expr: Column | None = None) -> DataFrame:
        """Prefilter `df` on its key, or `key_expr`, without a shuffle. May keep false positives."""
        return self._sift(df, col(self._key) if key_expr is None else key_expr, "semi")

    def join(self, df: DataFrame, hot: HotKeys | None = None) -> DataFrame:
        """Inner join `df` with the backing DataFrame, detecting hot keys unless `hot` is given."""
        hot = detect_hot_keys(df, self._key) if hot is None else hot
        return salted_join(self.candidates(df), self._stored, self._key, hot_left=hot)

    def others(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows whose key is not in the set, as two DataFrames.

        The first needs no shuffle; the second holds the shuffled Bloom filter false positives.
        """
        unmatched = self._sift(df, col(self._key), "anti")
        if fits_broadcast(self._stored):
            return unmatched, df.limit(0)
        keys = self._stored.select(self._key, lit(True).alias("_is_listed"))
        hot = detect_hot_keys(df, self._key)
        joined = salted_join(self.candidates(df), keys, self._key, "left", hot)
        return unmatched, joined.where(isnull("_is_listed")).select(df.columns)

    def _sift(self, df: DataFrame, key_expr: Column, how: str) -> DataFrame:
        if fits_broadcast(self._stored):
            keys = self._stored.select(col(self._key).alias("_sought"))
            return df.join(broadcast(keys), key_expr == col("_sought"), how)
        missing_bits = _bits(key_expr).bitwiseAND(bitwise_not("_bits"))
        might_contain = (self._word(key_expr) == col("_word")) & (missing_bits == 0)
        return df.join(broadcast(self._filter), might_contain, how)

    def _word(self, key_expr: Column) -> Column:
        return pmod(F.hash(key_expr), lit(self._word_count))

    @cached_property
    def _word_count(self) -> int:
        return min(self._stored.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)

    @cached_property
    def _filter(self) -> DataFrame:
        key = col(self._key)
        words = self._stored.groupBy(self._word(key).alias("_word"))
        return materialize(words.agg(bit_or(_bits(key)).alias("_bits")))


def _bits(key_expr: Column) -> Column:
    """Return a key's bitmask within its word. Shifts use only the low six bits of the offset."""
    offsets = (
        shiftright(F.hash(key_expr, lit(1)), 6 * n) for n in range(_BITS_PER_KEY)
    )
    one = lit(1).cast("long")
    bits = [call_function("shiftleft", one, offset) for offset in offsets]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
