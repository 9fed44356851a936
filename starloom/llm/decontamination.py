"""Detect and remove passages in training documents that overlap with benchmark test items."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    sha2,
    xxhash64,
)

from starloom.llm.batches import Kernel, apply_text_kernel, encode_utf8
from starloom.llm.frames import (
    partition_by_size,
    restore_columns,
    stash_columns,
    materialise,
)
from starloom.llm.suffix_automaton import SuffixAutomaton
from starloom.llm.words import ALPHANUMERIC, Words, find_words

# An automaton uses about 100x the size of its items in memory during construction, and 10x after.
SHARD_BYTES = 2 << 20
PASS_BYTES = 128 << 20

_SCAN_RESULT_SCHEMA = """n_words long, n_hit long, longest_match long, item_ids array<string>,
    hit_spans array<struct<start: long, end: long>>, remainder binary"""
_SCAN_RESULT_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "longest_match": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "hit_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "remainder": pa.binary(),
    }
)


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    window: int = 13,
    max_coverage: float = 0.05,
    shard_bytes: int = SHARD_BYTES,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Remove passages from each `text` that match the benchmark `items` (`item_id`, `text`).

    Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased.
    A word is a hit if it is part of a match of at least `window` words with one item, or of a full
    match with a shorter item. The added columns describe the original text:

    - `n_words`, `n_hit`: the total and hit word counts.
    - `hit_spans`: the maximal runs of hit words, zero-based and end-exclusive.
    - `longest_match`: the longest run of words shared with an item around a hit, or 0 if none.
    - `item_ids`: the distinct ids of the matched items, as sorted strings; a null id becomes ''.
    - `contaminated`: whether hits cover at least `max_coverage` of the words.

    Null or empty texts have no words and are left unchanged. Items without words match nothing.
    Rows are evaluated independently, so null ids and duplicate rows need no special handling.

    Executors compile the items into suffix automata, one per `shard_bytes` of items. The automata
    are broadcast and the documents are scanned without a shuffle, once per `pass_bytes` of automata.
    """
    stashed_df = stash_columns(docs, "doc_id", "text")
    join_key = concat_ws(":", xxhash64("doc_id"), sha2(encode_utf8(), 256))
    stashed_df = stashed_df.withColumn("identity", join_key)
    scanned_df = None
    for automata in _batch_automata(
        _build_automata(items, window, shard_bytes), pass_bytes
    ):
        if scanned_df is None:
            input_df = stashed_df.withColumn(
                "earlier", lit(None).cast(f"struct<{_SCAN_RESULT_SCHEMA}>")
            )
        else:
            earlier = col("found").withField("remainder", lit(b"")).alias("earlier")
            hits_df = scanned_df.where("found.n_hit > 0").select("identity", earlier)
            input_df = stashed_df.join(
                materialise(hits_df.dropDuplicates(["identity"])), "identity", "left"
            )
        scanned_df = input_df.withColumn("found", _build_scan_column(docs, automata))

    result = col("found")
    threshold = Fraction(str(max_coverage))
    meets_threshold = (
        result.n_hit * threshold.denominator >= result.n_words * threshold.numerator
    )
    output_fields = ("n_words", "n_hit", "hit_spans", "longest_match", "item_ids")
    return restore_columns(
        scanned_df,
        docs,
        text=coalesce(result.remainder.cast("string"), "text"),
        **{name: result[name] for name in output_fields},
        contaminated=(result.n_hit > 0) & meets_threshold,
    )


def _build_automata(items: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Shard the items by size and return each `shard` with its pickled `automaton` and `size`."""

    def build_automaton(shard: pa.Table) -> pa.Table:
        words = find_words(shard["text"].combine_chunks(), ALPHANUMERIC)
        pickled = cloudpickle.dumps(
            SuffixAutomaton(shard["item_id"].to_pylist(), words, window)
        )
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "size": [len(pickled)],
                "automaton": [pickled],
            }
        )

    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    distinct_df = items.select(item_id, encode_utf8().alias("text")).distinct()
    row_size = octet_length("item_id") + octet_length("text")
    shard_id, shard_count = partition_by_size(distinct_df, row_size, shard_bytes)
    shards = (
        distinct_df.withColumn("shard", shard_id)
        .repartition(shard_count, "shard")
        .groupBy("shard")
    )
    return materialise(
        shards.applyInArrow(build_automaton, "shard long, size long, automaton binary")
    )


def _batch_automata(automata: DataFrame, pass_bytes: int) -> Iterator[list[bytes]]:
    """Yield the pickled automata in batches of at most `pass_bytes`.

    An oversized automaton gets its own batch. Empty input yields one empty batch.
    """
    batches, batch_bytes = [[]], 0
    for shard_id, size in sorted(automata.select("shard", "size").collect()):
        if batches[-1] and batch_bytes + size > pass_bytes:
            batches.append([])
            batch_bytes = 0
        batches[-1].append(shard_id)
        batch_bytes += size
    for batch in batches:
        yield [
            bytes(row.automaton)
            for row in automata.where(col("shard").isin(batch)).collect()
        ]


def _build_scan_column(docs: DataFrame, automata: list[bytes]) -> Column:
    broadcast = docs.sparkSession.sparkContext.broadcast(automata)

    def create_kernel() -> Kernel:
        return partial(
            _scan_texts, [pickle.loads(automaton) for automaton in broadcast.value]
        )

    return apply_text_kernel(create_kernel, _SCAN_RESULT_SCHEMA, "earlier")


@dataclass
class _MatchAccumulator:
    """Matches accumulated for a single text across automata and passes."""

    spans: list[tuple[int, int]] = field(default_factory=list)
    windows: set[tuple[SuffixAutomaton, int, int]] = field(default_factory=set)
    item_ids: set[str] = field(default_factory=set)
    longest: int = 0


def _scan_texts(
    automata: list[SuffixAutomaton], texts: pa.Array, earlier: pa.Array
) -> pa.Array:
    words = find_words(texts, ALPHANUMERIC)
    encoded_words = words.values.dictionary_encode()
    offsets = words.offsets.tolist()
    accumulators = [_MatchAccumulator() for _ in range(len(texts))]
    for acc, previous in zip(accumulators, earlier.to_pylist()):
        if previous:
            acc.spans = [(span["start"], span["end"]) for span in previous["hit_spans"]]
            acc.item_ids, acc.longest = (
                set(previous["item_ids"]),
                previous["longest_match"],
            )
    for automaton in automata:
        for text_idx, match in automaton.scan(encoded_words, words.offsets):
            acc, end = accumulators[text_idx], match.end - offsets[text_idx]
            acc.spans.append((end - match.length, end))
            acc.windows.add((automaton, match.state, match.length))
            acc.longest = max(acc.longest, match.matched)

    results = []
    for text_idx, acc in enumerate(accumulators):
        spans = _merge_spans(acc.spans)
        for automaton, state, length in acc.windows:
            acc.item_ids.update(automaton.items_with(state, length))
        remainder = (
            _remove_spans(texts[text_idx].as_py(), words, offsets[text_idx], spans)
            if spans
            else None
        )
        n_words = offsets[text_idx + 1] - offsets[text_idx]
        n_hit = sum(end - start for start, end in spans)
        results.append(
            (n_words, n_hit, acc.longest, sorted(acc.item_ids), spans, remainder)
        )
    return pa.array(results, _SCAN_RESULT_ARROW_TYPE)


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _remove_spans(
    text: bytes, words: Words, word_offset: int, spans: list[tuple[int, int]]
) -> bytes:
    parts, position = [], 0
    for start, end in spans:
        parts.append(text[position : words.starts[word_offset + start]])
        last_word_idx = word_offset + end - 1
        position = words.starts[last_word_idx] + len(
            words.values[last_word_idx].as_py()
        )
    return b"".join([*parts, text[position:]])
