"""A generalised suffix automaton over the words of test items (Blumer et al., 1985 and 1987)."""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.words import Words

_ROOT = 0

_BITS_PER_PAIR = 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Match(NamedTuple):
    """A window ending at word index `end` (exclusive), within a match of `matched` words."""

    end: int
    length: int
    matched: int
    state: int


class SuffixAutomaton:
    """Matches any contiguous word sequence of any item, using space linear in the total item length.

    A window is `window` consecutive words of an item, or the entire item if it is shorter. A state
    represents sequences that are suffixes of one another, so (state, length) identifies a window.
    After construction, states are stored in flat arrays that take about 60 bytes per input word.
    """

    def __init__(self, item_ids: Sequence[str], words: Words, window: int):
        encoded = words.values.dictionary_encode()
        tokens = encoded.indices.to_numpy()
        items = [item.tolist() for item in np.split(tokens, words.offsets[1:-1])]
        builder = _AutomatonBuilder()
        paths = [builder.add(item) for item in items]
        self._window = window
        self._vocabulary = encoded.dictionary
        self._pairs = _BigramFilter(tokens)

        # Minimum length of a window ending in each word. The last entry is for out-of-vocabulary words.
        self._shortest = np.array(
            [window] * len(self._vocabulary) + [window + 1], np.int32
        )
        for item in filter(None, items):
            self._shortest[item[-1]] = min(self._shortest[item[-1]], len(item))

        self._first_moves = array("i", accumulate(map(len, builder.moves), initial=0))
        self._move_tokens = array(
            "i", (token for edges in builder.moves for token in sorted(edges))
        )
        self._targets = array(
            "i", (edges[token] for edges in builder.moves for token in sorted(edges))
        )
        self._links = array("i", builder.links)
        self._lengths = array("i", builder.lengths)
        short_item_states = {path[-1] for path in paths if 0 < len(path) < window}
        self._window_states, self._short_states = builder.suffixes(
            window, short_item_states
        )

        def get_window_codes(path: list[int]) -> set[int]:
            full_windows = {
                self._code(self._window_states[state], window)
                for state in path[window - 1 :]
            }
            return full_windows or {self._code(state, len(path)) for state in path[-1:]}

        postings = sorted(
            (code, item)
            for item, path in enumerate(paths)
            for code in get_window_codes(path)
        )
        self._windows = array("q", (code for code, _ in postings))
        self._owners = array("i", (item for _, item in postings))
        self._item_ids = list(item_ids)

    def items_with(self, state: int, length: int) -> list[str]:
        """Return the ids of the items that contain the window identified by `state` and `length`."""
        code = self._code(state, length)
        item_indices = self._owners[
            bisect_left(self._windows, code) : bisect_right(self._windows, code)
        ]
        return [self._item_ids[index] for index in item_indices]

    def scan(
        self, words: pa.DictionaryArray, offsets: np.ndarray
    ) -> Iterator[tuple[int, Match]]:
        """Yield (text index, match) for every occurrence of a window, ordered by end position.

        Text i consists of `words[offsets[i]:offsets[i + 1]]`. A match cannot span a bigram that
        appears in no item, so texts are split at those bigrams. A segment is run through the
        automaton only if it is long enough for a window that could end in it.
        """
        vocab_ids = (
            pc.index_in(words.dictionary, self._vocabulary).fill_null(-1).to_numpy()
        )
        tokens = vocab_ids[words.indices.to_numpy()]
        is_continuation = np.zeros(len(tokens) + 1, bool)
        in_vocab = np.flatnonzero((tokens[:-1] >= 0) & (tokens[1:] >= 0))
        is_continuation[in_vocab + 1] = self._pairs.may_hold(
            tokens[in_vocab], tokens[in_vocab + 1]
        )
        is_continuation[offsets] = False
        boundaries = np.flatnonzero(~is_continuation)
        is_candidate = np.diff(boundaries) >= np.minimum.reduceat(
            self._shortest[tokens], boundaries[:-1]
        )
        starts = boundaries[:-1][is_candidate]
        ends = boundaries[1:][is_candidate]
        text_indices = offsets.searchsorted(starts, "right") - 1
        for text_index, start, end in zip(
            text_indices.tolist(), starts.tolist(), ends.tolist()
        ):
            for match in self._stream(tokens[start:end].tolist(), start):
                yield text_index, match

    def _stream(self, tokens: Sequence[int], start: int) -> Iterator[Match]:
        links, lengths = self._links, self._lengths
        state, matched = _ROOT, 0
        for end, token in enumerate(tokens, start + 1):
            while (target := self._move(state, token)) is None:
                state = links[state]
                matched = lengths[state]
            state, matched = target, matched + 1
            if matched >= self._window:
                yield Match(end, self._window, matched, self._window_states[state])
            short_state = self._short_states[state]
            while short_state:
                if lengths[short_state] <= matched:
                    yield Match(end, lengths[short_state], matched, short_state)
                short_state = self._short_states[links[short_state]]

    def _move(self, state: int, token: int) -> int | None:
        end = self._first_moves[state + 1]
        index = bisect_left(self._move_tokens, token, self._first_moves[state], end)
        return (
            self._targets[index]
            if index < end and self._move_tokens[index] == token
            else None
        )

    def _code(self, state: int, length: int) -> int:
        return state * (self._window + 1) + length


class _BigramFilter:
    """A single-hash Bloom filter over token bigrams. False positives are possible."""

    def __init__(self, tokens: np.ndarray):
        self._width = (_BITS_PER_PAIR * max(len(tokens), 1)).bit_length()
        is_set = np.zeros(1 << self._width, bool)
        is_set[self._places(tokens[:-1], tokens[1:])] = True
        self._bits = np.packbits(is_set, bitorder="little")

    def may_hold(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask that is false for each bigram that is definitely not in the filter."""
        positions = self._places(left, right)
        return (self._bits[positions >> 3] >> (positions & 7) & 1).astype(bool)

    def _places(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        hashes = (
            left.astype(np.uint64) * _HASH_MULTIPLIER + right.astype(np.uint64)
        ) * _HASH_MULTIPLIER
        return (hashes >> np.uint64(64 - self._width)).astype(np.int64)


class _AutomatonBuilder:
    """Builds the automaton, tracking each state's transitions, suffix link and maximum length."""

    def __init__(self):
        self.moves: list[dict[int, int]] = [{}]
        self.links, self.lengths = [-1], [0]

    def add(self, item: Sequence[int]) -> list[int]:
        """Add an item to the automaton and return the state of each of its prefixes."""
        path, last = [], _ROOT
        for token in item:
            if token in self.moves[last]:
                last = self._successor(last, token)
            else:
                state = last
                last = self._new_state(self.lengths[last] + 1, _ROOT, {})
                while state >= 0 and token not in self.moves[state]:
                    self.moves[state][token] = last
                    state = self.links[state]
                if state >= 0:
                    self.links[last] = self._successor(state, token)
            path.append(last)
        return path

    def suffixes(self, window: int, short_item_states: set[int]) -> tuple[array, array]:
        """Map each state to the states of its `window`-word suffix and longest short-item suffix."""
        window_states, short_states = (
            array("i", [_ROOT]) * len(self.links) for _ in range(2)
        )
        for state in sorted(range(1, len(self.links)), key=self.lengths.__getitem__):
            link = self.links[state]
            if self.lengths[state] >= window:
                window_states[state] = window_states[link] or state
            short_states[state] = (
                state if state in short_item_states else short_states[link]
            )
        return window_states, short_states

    def _successor(self, state: int, token: int) -> int:
        """Return the state whose longest sequence is that of `state` plus `token`, cloning if needed."""
        target = self.moves[state][token]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._new_state(length, self.links[target], dict(self.moves[target]))
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone

    def _new_state(self, length: int, link: int, transitions: dict[int, int]) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.lengths) - 1
