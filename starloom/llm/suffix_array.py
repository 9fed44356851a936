"""Suffix arrays by induced sorting (SA-IS) and permuted longest-common-prefix (PLCP) arrays.

The algorithms follow Nong, Zhang and Chan, "Linear suffix array construction by almost pure
induced-sorting" (2009), and Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix
array" (2009). Their element-wise scans are vectorised here to process one block at a time.
"""

from __future__ import annotations

import numpy as np


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic suffix order."""
    if not len(data):
        return np.empty(0, np.int32)
    symbols = np.zeros(len(data) + 1, np.int16)
    np.add(data, 1, out=symbols[:-1], dtype=np.int16)
    return _sort_suffixes(symbols)[1:]


def compute_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in `suffix_array`, in text order.

    If the same byte precedes both suffixes, the length is one less than at the previous position.
    Only the remaining (irreducible) positions are compared, eight bytes at a time.
    """
    size = len(data)
    prev_suffix = np.full(size, size, np.int32)
    prev_suffix[suffix_array[1:]] = suffix_array[:-1]
    prev_byte = np.full(size + 1, -1, np.int16)
    prev_byte[1:size] = data[:-1]
    pending = np.flatnonzero(
        (prev_byte[:-1] != prev_byte[prev_suffix]) | (prev_suffix == size)
    )
    uint64_view = sliding_uint64_view(np.concatenate([data, np.zeros(8, np.uint8)]))
    match_ends = np.zeros(size, np.int32)
    pos = pending.astype(np.int32)
    prev_pos = prev_suffix[pending]
    while len(pending):
        diff_bits = uint64_view[pos] ^ uint64_view[prev_pos]
        n_matched = (
            (diff_bits.view(np.uint8).reshape(-1, 8) != 0)
            .argmax(axis=1)
            .astype(np.int32)
        )
        n_matched[diff_bits == 0] = 8
        np.minimum(n_matched, size - np.maximum(pos, prev_pos), out=n_matched)
        match_ends[pending] = pos + n_matched
        full_match = n_matched == 8
        pending = pending[full_match]
        pos = pos[full_match] + 8
        prev_pos = prev_pos[full_match] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of each sliding eight-byte window as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of two or more symbols, which must end in a unique 0 sentinel."""
    # A suffix is S-type if it sorts before the next. A run of one symbol takes the type of its end.
    run_ends = np.flatnonzero(symbols[:-1] != symbols[1:])
    is_s_run = symbols[run_ends] < symbols[run_ends + 1]
    is_s_type = np.append(np.repeat(is_s_run, np.diff(run_ends, prepend=-1)), True)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)

    suffix_array = _induced_sort(
        symbols, is_s_type, lms_positions[symbols[lms_positions].argsort(kind="stable")]
    )
    lms_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
        suffix_array[is_lms[suffix_array]]
    ]
    names = _name_lms_substrings(symbols, lms_positions, lms_order)
    if names[lms_order[-1]] < len(names) - 1:
        lms_order = _sort_suffixes(names)
    return _induced_sort(symbols, is_s_type, lms_positions[lms_order])


def _name_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Name the sorted leftmost S-type (LMS) substrings by rank. Equal substrings share a name."""
    starts = lms_positions[lms_order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[lms_order]
    is_new_name = np.append(False, lengths[1:] != lengths[:-1])
    pending = np.flatnonzero(~is_new_name)[1:]
    depth = 0
    while len(pending):
        mismatch = (
            symbols[starts[pending] + depth] != symbols[starts[pending - 1] + depth]
        )
        is_new_name[pending[mismatch]] = True
        pending = pending[~mismatch & (lengths[pending] > depth)]
        depth += 1
    names = np.empty(len(lms_order), np.int32)
    names[lms_order] = np.cumsum(is_new_name)
    return names


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Induce the order of the L-type and then the S-type suffixes from the sorted LMS suffixes."""
    bucket_sizes = np.bincount(symbols)
    bucket_ends = np.cumsum(bucket_sizes)
    s_type_counts = np.bincount(symbols[is_s_type], minlength=len(bucket_sizes))
    sub_bucket_sizes = np.column_stack(
        [bucket_sizes - s_type_counts, s_type_counts]
    ).ravel()
    is_s_slot = np.repeat(np.tile([False, True], len(bucket_sizes)), sub_bucket_sizes)

    # Unfilled slots hold position 0, which has no predecessor and so induces nothing.
    suffix_array = np.zeros(len(symbols), np.int32)
    buckets = symbols[sorted_lms]
    lms_cumsum = np.cumsum(np.bincount(buckets, minlength=len(bucket_sizes)))
    suffix_array[(bucket_ends - lms_cumsum)[buckets] + np.arange(len(sorted_lms))] = (
        sorted_lms
    )
    _induce_pass(
        suffix_array,
        ~is_s_slot,
        np.where(is_s_type, -1, symbols),
        bucket_ends - bucket_sizes,
    )

    # Run the backward scan as a forward scan with the array and the alphabet reversed.
    is_s_slot[0] = False
    reversed_buckets = np.where(is_s_type, len(bucket_sizes) - 1 - symbols, -1)
    _induce_pass(
        suffix_array[::-1],
        is_s_slot[::-1],
        reversed_buckets,
        (len(symbols) - bucket_ends)[::-1].copy(),
    )
    return suffix_array


def _induce_pass(
    suffix_array: np.ndarray,
    unfilled: np.ndarray,
    buckets: np.ndarray,
    heads: np.ndarray,
) -> None:
    """Scan `suffix_array` and insert each suffix's predecessor at the head of its bucket, if any.

    All entries before the next unfilled slot are final, so they are processed as one block.
    """
    prev_bucket = np.concatenate([[-1], buckets[:-1]], dtype=buckets.dtype)
    flags = bytearray(unfilled.tobytes() + b"\1")
    unfilled = np.frombuffer(flags, bool)
    position = 0
    while position < len(suffix_array):
        end = flags.find(1, position)
        block, position = suffix_array[position:end], end
        targets = prev_bucket.take(block)
        bucket_order = targets.argsort(kind="stable")
        targets = targets.take(bucket_order)
        n_skipped = targets.searchsorted(0)
        if n_skipped < len(targets):
            targets = targets[n_skipped:].astype(np.intp)
            slots = (
                heads[targets] + np.arange(len(targets)) - targets.searchsorted(targets)
            )
            suffix_array[slots] = block[bucket_order[n_skipped:]] - 1
            unfilled[slots] = False
            heads[targets] = slots + 1
