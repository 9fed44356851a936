"""Anchor fingerprints that co-locate identical byte windows regardless of their offset.

A window's anchor is its fixed-size substring with the smallest hash (Schleimer, Wilkerson and
Aiken, "Winnowing", 2003). Identical windows have identical anchors, and adjacent windows usually
share an anchor, so a text has far fewer runs than windows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from starloom.llm.batches import find_run_starts
from starloom.llm.suffix_array import sliding_uint64_view

MIN_ANCHOR_BYTES = 8

# Windows are ranked in cache-sized blocks, with positions packed into the low bits of the hashes.
_BLOCK_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class AnchorRuns(NamedTuple):
    """Runs of windows [`start`, `end`) in a `text` that share an `anchor` hash.

    `places` counts the distinct anchor positions in each run.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    places: np.ndarray


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int, anchor_bytes: int
) -> AnchorRuns:
    """Group the windows of each text delimited by `offsets` into maximal runs sharing an anchor."""
    text_starts = offsets[:-1]
    start_limits = offsets[1:] - window_bytes + 1
    has_window = text_starts < start_limits
    if not has_window.any():
        return AnchorRuns(*[np.empty(0, np.int64)] * 5)
    change_offsets, anchors = _find_anchor_changes(data, window_bytes, anchor_bytes)
    boundaries = np.sort(
        np.concatenate(
            [change_offsets, text_starts[has_window], start_limits[has_window]]
        )
    )
    text_ids = offsets.searchsorted(boundaries[:-1], "right") - 1
    is_valid = (boundaries[:-1] < start_limits[text_ids]) & (
        boundaries[:-1] < boundaries[1:]
    )
    text_ids = text_ids[is_valid]
    starts = boundaries[:-1][is_valid]
    ends = boundaries[1:][is_valid]
    anchors = anchors[change_offsets.searchsorted(starts, "right") - 1]
    run_starts = find_run_starts(text_ids, anchors)
    position_counts = np.diff(run_starts, append=len(text_ids))
    base_offsets = text_starts[text_ids[run_starts]]
    ends = ends[run_starts + position_counts - 1]
    return AnchorRuns(
        text_ids[run_starts],
        starts[run_starts] - base_offsets,
        ends - base_offsets,
        anchors[run_starts],
        position_counts,
    )


def _find_anchor_changes(
    data: np.ndarray, window_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor position changes, and the new anchors' hashes."""
    change_offsets = []
    anchors = []
    last_anchor_offset = -1
    positions = np.arange(_BLOCK_SIZE + window_bytes, dtype=np.uint64)
    for block_start in range(0, len(data) - window_bytes + 1, _BLOCK_SIZE):
        hashes = _hash_substrings(
            data[block_start : block_start + _BLOCK_SIZE + window_bytes - 1],
            anchor_bytes,
        )
        ranks = hashes & ~_POSITION_MASK | positions[: len(hashes)]
        width = 1
        num_candidates = window_bytes - anchor_bytes + 1
        while step := min(width, num_candidates - width):
            ranks = np.minimum(ranks[:-step], ranks[step:])
            width += step
        run_starts = find_run_starts(ranks)
        anchor_positions = (ranks[run_starts] & _POSITION_MASK).astype(np.int64)
        carried_over = int(block_start + anchor_positions[0] == last_anchor_offset)
        change_offsets.append(block_start + run_starts[carried_over:])
        anchors.append(hashes[anchor_positions[carried_over:]])
        last_anchor_offset = block_start + anchor_positions[-1]
    return np.concatenate(change_offsets), np.concatenate(anchors).view(np.int64)


def _hash_substrings(data: np.ndarray, size: int) -> np.ndarray:
    hashes = sliding_uint64_view(data) * _HASH_MULTIPLIER
    width = MIN_ANCHOR_BYTES
    while step := min(width, size - width):
        left = hashes[:-step]
        hashes = ((left ^ left >> np.uint64(29)) + hashes[step:]) * _HASH_MULTIPLIER
        width += step
    return hashes
