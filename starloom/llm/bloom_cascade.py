"""Exact set membership for keys from a known universe, as a native column expression.

Implements the filter cascade of Larisch et al., "CRLite" (2017). The first Bloom filter contains
the set's members, the second the non-members that pass the first, the third the members that pass
the second, and so on until a level has no false positives.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_get,
    bit_or,
    call_function,
    col,
    explode,
    forall,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from starloom.llm.frames import nested_literal
from starloom.sources.tables import materialize

_MIN_PROBES = 4


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored in 64-bit `words`, with `probes` hash functions.

    The false positive rate is about 2 ** -probes.
    """

    seed: int
    probes: int
    words: tuple[int, ...]

    @classmethod
    def of(cls, keys: DataFrame, key_count: int, probes: int, seed: int) -> BloomFilter:
        """Build a filter from the `key` column, collecting only the bit array to the driver."""
        word_count = math.ceil(key_count * probes / math.log(2) / 64)
        key_probes = keys.withColumn("probe", explode(lit(list(range(probes)))))
        word_index, bit_index = _probe_position(
            col("key"), col("probe"), seed, word_count
        )
        bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
        words_by_index = dict(
            key_probes.groupBy(word_index).agg(bit_or(bit_mask)).collect()
        )
        return cls(
            seed, probes, tuple(words_by_index.get(i, 0) for i in range(word_count))
        )

    def may_hold(self, key: Column) -> Column:
        """Check whether the filter might contain `key`. False positives are possible."""
        words = nested_literal(self.words, "array<long>")

        def is_bit_set(probe: Column) -> Column:
            word_index, bit_index = _probe_position(
                key, probe, self.seed, len(self.words)
            )
            return bit_get(words[word_index], bit_index) == 1

        return forall(lit(list(range(self.probes))), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters, each containing the false positives of the previous level."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def of(cls, members: DataFrame, universe: DataFrame) -> BloomCascade:
        """Build a cascade for the distinct `members` within `universe`; both need a `key` column.

        The first level is sized to yield about as many false positives as there are members, so
        the cascade grows linearly with the set and only logarithmically with the universe. The
        only join happens here, between `members` and the distinct keys that pass that level.
        """
        levels, included, excluded = [], members, universe
        while key_count := included.count():
            probes = _MIN_PROBES
            if not levels:
                universe_size = universe.agg(approx_count_distinct("key")).first()[0]
                probes = max(
                    probes, math.ceil(math.log2(1 + universe_size / key_count))
                )
            levels.append(BloomFilter.of(included, key_count, probes, seed=len(levels)))
            false_positives = excluded.where(levels[-1].may_hold(col("key")))
            if len(levels) == 1:
                false_positives = false_positives.distinct().join(
                    members, "key", "anti"
                )
            included, excluded = materialize(false_positives), included
        return cls(tuple(levels))

    def holds(self, key: Column) -> Column:
        """Check whether `key` is a member. Only keys outside the universe can be false positives."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.may_hold(key) & ~is_member
        return is_member


def _probe_position(
    key: Column, probe: Column, seed: int, word_count: int
) -> tuple[Column, Column]:
    hash_value = xxhash64(lit(seed), probe, key)
    word_index = pmod(shiftright(hash_value, 6), lit(word_count))
    return word_index.cast("int"), hash_value.bitwiseAND(63).cast("int")
