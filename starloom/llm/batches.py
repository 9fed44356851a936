"""Helpers for chunking Arrow batches by size and working with flat arrays in tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, struct

CHUNK_BYTES = 1 << 20

Kernel = Callable[..., pa.Array]


def encode_utf8(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(column, lit("")).cast("binary")


def apply_text_kernel(
    kernel_factory: Callable[[], Kernel],
    result_type: str,
    *extra_cols: str,
    portion_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply a Python kernel to the bytes of `text` and any `extra_cols` as an Arrow UDF.

    Each task calls `kernel_factory` once. The kernel receives arrays holding about `portion_bytes`
    of complete texts at a time, and returns one value per text.
    """

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch.field(0), portion_bytes):
                yield kernel(*batch[chunk_slice].flatten())

    # Mark the UDF nondeterministic so that a filter on its result doesn't evaluate it twice.
    kernel_udf = arrow_udf(compute, result_type).asNondeterministic()
    return kernel_udf(struct(encode_utf8().alias("text"), *extra_cols))


def iter_chunk_slices(
    texts: pa.Array, portion_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Return consecutive slices that each cover at most `portion_bytes` plus one text."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = [*find_run_starts(starts // portion_bytes).tolist(), len(texts)]
    return map(slice, boundaries, boundaries[1:])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch],
    group_col: str,
    payload_col: str,
    portion_bytes: int,
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by `group_col` into tables without splitting any group.

    Each table ends with the group that brings the size of `payload_col` to `portion_bytes` or more.
    """
    buffer, buffered_bytes, last_group = [], 0, None
    for batch in filter(len, batches):
        groups = batch[group_col].to_numpy()
        offsets = lengths_to_offsets(pc.binary_length(batch[payload_col]).to_numpy())
        group_starts = find_run_starts(groups)[int(groups[0] == last_group) :]
        group_offsets = offsets[group_starts]
        start_row = 0
        while True:
            split_index = group_offsets.searchsorted(
                offsets[start_row] + portion_bytes - buffered_bytes
            )
            if split_index == len(group_starts):
                break
            yield pa.Table.from_batches(
                [*buffer, batch[start_row : group_starts[split_index]]]
            )
            buffer = []
            buffered_bytes = 0
            start_row = group_starts[split_index]
        buffer.append(batch[start_row:])
        buffered_bytes += offsets[-1] - offsets[start_row]
        last_group = groups[-1]
    if buffer:
        yield pa.Table.from_batches(buffer)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes, and their start offsets followed by the end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def struct_array(**fields) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the first index and every index where any column changes value."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)
