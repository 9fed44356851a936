"""Exact substring deduplication using suffix arrays over shards of the corpus.

A window is a substring of the minimum length, and its first occurrence is called "fresh". Each step
emits only fresh windows, and duplicates are inferred from the gaps. A passage with a million copies
has one fresh occurrence, so it is reduced to one row before each shuffle and is never joined back.

1. Mark windows whose anchor occurs only once as fresh. This shuffles no text.
2. Split the remaining windows into segments by anchor, so identical windows land in the same shard.
3. Group identical windows using each shard's suffix and LCP arrays. The first per group is fresh.
4. Remove the bytes covered by duplicate windows from each document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_list,
    concat,
    flatten,
    isnotnull,
    lit,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
    when,
)

from starloom.llm.anchors import MIN_ANCHOR_BYTES, find_anchor_runs
from starloom.llm.batches import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    apply_text_kernel,
    iter_chunk_slices,
    expand_ranges,
    struct_array,
    encode_utf8,
    rebatch_by_group,
)
from starloom.llm.frames import with_unique_key, restore_columns, materialise
from starloom.llm.suffix_array import compute_permuted_lcp, build_suffix_array

# Sorting needs about 60 bytes of memory per input byte, and a shard can reach twice this size.
SHARD_BYTES = 3 << 19

# Anchor sizes as fractions of the window size, in the order they are tried.
_ANCHOR_FRACTIONS = (1 / 3, 2 / 3, 5 / 6, 1)

_SEGMENT_WINDOWS = 256
_SEGMENTS_PER_BATCH = 1 << 14

_Batches = Iterator[pa.RecordBatch]


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove from `text` every substring of `min_bytes` bytes that also occurs earlier.

    Occurrences are ordered by `doc_id`, then by start offset. Substrings may overlap, never span
    documents, and are matched against the original input. The result is exact: hashes only
    determine where bytes are compared. The added columns are:

    - `n_bytes`, `n_removed`: the UTF-8 length of the input text and the number of bytes removed.
    - `removed_spans`: the maximal removed ranges, as 0-based byte offsets (end exclusive).
    - `kept_bytes`: the remaining bytes. In the output `text`, a split character becomes U+FFFD.

    Null texts stay null and count as 0 bytes. Null ids sort last and ties are broken in a fixed
    order, so one of a set of duplicate rows keeps its text. Long texts are never truncated.
    """
    if min_bytes < MIN_ANCHOR_BYTES:
        raise ValueError(f"repeats must be at least {MIN_ANCHOR_BYTES} bytes long")
    anchor_sizes = sorted(
        {
            max(int(min_bytes * fraction), MIN_ANCHOR_BYTES)
            for fraction in _ANCHOR_FRACTIONS
        }
    )
    df = with_unique_key(docs)
    texts = df.select("key", encode_utf8().alias("bytes"))
    unique_runs = materialise(
        _merge_run_boundaries(
            _find_unique_anchor_runs(texts, min_bytes, anchor_sizes[0])
        )
    )
    candidates = texts.join(unique_runs, "key", "left").withColumn("origin", lit(0))
    first_runs = materialise(
        _merge_run_boundaries(
            _find_first_occurrence_runs(
                candidates, min_bytes, anchor_sizes, shard_bytes
            )
        )
    )

    fresh_runs = (
        unique_runs.union(first_runs)
        .groupBy("key")
        .agg(flatten(collect_list("fresh")).alias("fresh"))
    )
    result_schema = (
        "kept_bytes binary, removed_spans array<struct<start: long, end: long>>"
    )
    result_col = apply_text_kernel(
        lambda: partial(_remove_repeated_spans, min_bytes), result_schema, "fresh"
    )
    df = df.join(fresh_runs.withColumn("fresh", sort_array("fresh")), "key", "left")
    kept_bytes = col("cut.kept_bytes")
    n_bytes = octet_length(encode_utf8()).cast("long")
    return restore_columns(
        df.withColumn("cut", result_col),
        docs,
        text=when(isnotnull("text"), make_valid_utf8(kept_bytes.cast("string"))),
        n_bytes=n_bytes,
        n_removed=n_bytes - octet_length(kept_bytes),
        removed_spans=col("cut.removed_spans"),
        kept_bytes=kept_bytes,
    )


def _find_unique_anchor_runs(
    texts: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Return the runs of windows (`key`, `start`, `end`) whose anchor is unique in the corpus."""

    def extract_runs(batches: _Batches) -> _Batches:
        for chunk in _chunk_batches(batches):
            runs = find_anchor_runs(
                *flatten_bytes(chunk["bytes"]), window, anchor_bytes
            )
            columns = [
                runs.anchor,
                runs.places,
                chunk["key"].take(runs.text),
                runs.start,
                runs.end,
            ]
            yield pa.record_batch(columns, ["anchor", "places", "key", "start", "end"])

    runs = texts.mapInArrow(
        extract_runs, "anchor long, places long, key long, start long, end long"
    )
    run_aggs = [F.min(column).alias(column) for column in ("key", "start", "end")]
    anchor_counts = runs.groupBy("anchor").agg(
        F.sum("places").alias("places"), *run_aggs
    )
    return anchor_counts.where("places = 1")


def _find_first_occurrence_runs(
    passages: DataFrame, window: int, anchor_sizes: list[int], shard_bytes: int
) -> DataFrame:
    """Use suffix arrays to find runs of first occurrences among windows not yet marked fresh.

    An anchor whose segments exceed a shard is a skewed key: a common phrase in many contexts. Its
    segments are split again with longer anchors, up to the full window, whose copies deduplicate.
    """

    def search_segments(segments: DataFrame) -> DataFrame:
        partitioned_df = segments.repartition("anchor").sortWithinPartitions("anchor")
        search_partition = partial(_search_shards, window, shard_bytes)
        return partitioned_df.mapInArrow(
            search_partition, "key long, start long, end long"
        )

    run_dfs = []
    for anchor_bytes in anchor_sizes:
        segments = materialise(_deduplicate_segments(passages, window, anchor_bytes))
        bytes_per_anchor = segments.groupBy("anchor").agg(F.sum("size").alias("size"))
        skewed_anchors = materialise(
            bytes_per_anchor.where(col("size") > shard_bytes).select("anchor")
        )
        if anchor_bytes == window or skewed_anchors.isEmpty():
            run_dfs.append(search_segments(segments))
            break
        run_dfs.append(search_segments(segments.join(skewed_anchors, "anchor", "anti")))
        passages = segments.join(skewed_anchors, "anchor", "semi")
        passages = passages.withColumn("fresh", lit(None).cast("array<long>"))
    return reduce(DataFrame.union, run_dfs)


def _deduplicate_segments(
    passages: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Split windows not marked `fresh` into segments by anchor, keeping the first copy of each."""

    def split_segments(batches: _Batches) -> _Batches:
        for chunk in _chunk_batches(batches):
            data, offsets = flatten_bytes(chunk["bytes"])
            rows, starts, ends = _find_repeated_windows(
                chunk["fresh"], np.diff(offsets) - window + 1
            )
            sizes = ends - starts + window - 1
            data = data[expand_ranges(offsets[rows] + starts, sizes)]
            offsets = lengths_to_offsets(sizes)
            runs = find_anchor_runs(data, offsets, window, anchor_bytes)

            # Cap the segment size, since periodic text forms a single run of unbounded length.
            counts = -((runs.start - runs.end) // _SEGMENT_WINDOWS)
            run_idx = np.repeat(np.arange(len(counts)), counts)
            segment_starts = runs.start[run_idx] + _SEGMENT_WINDOWS * expand_ranges(
                np.zeros_like(counts), counts
            )
            sizes = (
                np.minimum(runs.end[run_idx] - segment_starts, _SEGMENT_WINDOWS)
                + window
                - 1
            )
            span_idx = runs.text[run_idx]
            keys = chunk["key"].take(rows[span_idx])
            positions = offsets[span_idx] + segment_starts
            origins = (chunk["origin"].to_numpy()[rows] + starts)[
                span_idx
            ] + segment_starts
            for batch_start in range(0, len(run_idx), _SEGMENTS_PER_BATCH):
                batch_slice = slice(batch_start, batch_start + _SEGMENTS_PER_BATCH)
                content = data[
                    expand_ranges(positions[batch_slice], sizes[batch_slice])
                ]
                yield pa.record_batch(
                    {
                        "anchor": runs.anchor[run_idx[batch_slice]],
                        "bytes": binary_array(
                            content, lengths_to_offsets(sizes[batch_slice])
                        ),
                        "key": keys[batch_slice],
                        "origin": origins[batch_slice],
                    }
                )

    full_range = array(lit(0), octet_length("bytes") - window + 1).cast("array<long>")
    return (
        passages.where(~col("fresh").eqNullSafe(full_range))
        .mapInArrow(split_segments, "anchor long, bytes binary, key long, origin long")
        .groupBy("anchor", "bytes")
        .agg(F.min(struct("key", "origin")).alias("earliest"))
        .select("anchor", "bytes", "earliest.*", octet_length("bytes").alias("size"))
    )


def _search_shards(window: int, shard_bytes: int, batches: _Batches) -> _Batches:
    for shard in rebatch_by_group(batches, "anchor", "bytes", shard_bytes):
        # Sort into corpus order so that a window's first occurrence has the smallest position.
        shard = shard.sort_by([("key", "ascending"), ("origin", "ascending")])
        data, offsets = flatten_bytes(shard["bytes"].combine_chunks())
        suffix_array = build_suffix_array(data)
        group_starts = np.flatnonzero(
            compute_permuted_lcp(data, suffix_array)[suffix_array] < window
        )
        is_window_start = np.zeros(len(data), bool)
        is_window_start[expand_ranges(offsets[:-1], np.diff(offsets) - window + 1)] = (
            True
        )
        first_positions = np.minimum.reduceat(
            np.where(is_window_start[suffix_array], suffix_array, len(data)),
            group_starts,
        )
        is_fresh = np.zeros(len(data), bool)
        is_fresh[first_positions[first_positions < len(data)]] = True

        starts, ends = np.flatnonzero(np.diff(is_fresh, prepend=False)).reshape(-1, 2).T
        segment_idx = offsets.searchsorted(starts, "right") - 1
        shifts = (shard["origin"].to_numpy() - offsets[:-1])[segment_idx]
        keys = shard["key"].to_numpy()[segment_idx]
        yield pa.record_batch(
            {"key": keys, "start": starts + shifts, "end": ends + shifts}
        )


def _merge_run_boundaries(runs: DataFrame) -> DataFrame:
    """Merge adjacent runs per `key` and return their sorted start and end offsets as `fresh`."""
    grouped_df = runs.groupBy("key").agg(
        collect_list("start").alias("starts"), collect_list("end").alias("ends")
    )
    boundaries = concat(array_except("starts", "ends"), array_except("ends", "starts"))
    return grouped_df.select("key", sort_array(boundaries).alias("fresh"))


def _find_repeated_windows(
    fresh: pa.ListArray, window_counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the runs of windows not in `fresh`, as arrays of row indices, starts and ends."""
    boundaries = fresh.flatten().to_numpy()
    run_counts = fresh.value_lengths().fill_null(0).to_numpy() // 2
    offsets = lengths_to_offsets(run_counts)
    starts = np.insert(boundaries[1::2], offsets[:-1], 0)
    ends = np.insert(boundaries[::2], offsets[1:], window_counts)
    rows = np.repeat(np.arange(len(fresh)), run_counts + 1)
    return rows[starts < ends], starts[starts < ends], ends[starts < ends]


def _remove_repeated_spans(
    window: int, texts: pa.Array, fresh: pa.ListArray
) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    rows, starts, ends = _find_repeated_windows(fresh, np.diff(offsets) - window + 1)
    ends += window - 1
    is_boundary = np.ones(len(rows) + 1, bool)
    is_boundary[1:-1] = (rows[1:] != rows[:-1]) | (starts[1:] > ends[:-1])
    rows = rows[is_boundary[:-1]]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]

    keep_mask = np.ones(len(data), bool)
    keep_mask[expand_ranges(offsets[rows] + starts, ends - starts)] = False
    span_offsets = rows.searchsorted(np.arange(len(offsets)))
    kept_bytes = binary_array(
        data[keep_mask], offsets - lengths_to_offsets(ends - starts)[span_offsets]
    )
    spans = pa.ListArray.from_arrays(span_offsets, struct_array(start=starts, end=ends))
    return struct_array(kept_bytes=kept_bytes, removed_spans=spans)


def _chunk_batches(batches: _Batches) -> _Batches:
    return (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["bytes"])
    )
