"""Vectorised word splitting, and a cache that encodes each distinct word only once."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.batches import binary_array, flatten_bytes, lengths_to_offsets

# Word character classes. Both match all non-ASCII characters, so they also work on raw bytes.
NON_SPACE = r"[^\x20\x09-\x0D]"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

# Each `WordCache` call scans the whole cache, so pass this much text per call to amortise the cost.
CACHED_CHUNK_BYTES = 2 << 20

_CACHE_BYTES = 48 << 20


class Words(NamedTuple):
    """The words of a batch of texts. Text i consists of `values[offsets[i]:offsets[i + 1]]`."""

    values: pa.Array
    starts: np.ndarray
    offsets: np.ndarray


def find_words(texts: pa.Array, char_class: str) -> Words:
    """Return the ASCII-lowercased runs of `char_class` and the byte offset of each in its text."""
    data, text_offsets = flatten_bytes(texts)
    lowercased = data.tobytes().lower()
    is_word_char = re.compile(char_class).match
    lookup_table = bytes(bool(is_word_char(chr(byte))) for byte in range(256))
    in_word = np.frombuffer(lowercased.translate(lookup_table), bool)
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[text_offsets] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
    values = binary_array(
        np.frombuffer(lowercased, np.uint8)[in_word], lengths_to_offsets(ends - starts)
    )
    offsets = starts.searchsorted(text_offsets)
    return Words(
        values, starts - np.repeat(text_offsets[:-1], np.diff(offsets)), offsets
    )


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


class WordCache:
    """Caches the results of a vectorised word encoder, applying it only to cache misses.

    When full, the cache evicts its newer half, since the frequent words are in the older half.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], max_bytes: int = _CACHE_BYTES
    ):
        self._encode = encode
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.binary())
        self._results = encode(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        while (
            len(self._words)
            and self._words.nbytes + self._results.nbytes > self._max_bytes
        ):
            half = len(self._words) // 2
            self._words, self._results = self._words[:half], self._results[:half]
        dict_encoded = words.dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        slots = np.full(len(dict_encoded.dictionary), -1)
        slots[dict_indices[dict_indices >= 0]] = np.flatnonzero(dict_indices >= 0)
        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self._words) + np.arange(len(misses))
        new_words = dict_encoded.dictionary.take(misses)
        self._words = pa.concat_arrays([self._words, new_words])
        self._results = pa.concat_arrays([self._results, self._encode(new_words)])
        return self._results.take(slots[dict_encoded.indices.to_numpy()])
