"""Utilities for ragged arrays, stored as flat values plus the length of each row's run."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

# Texts are processed in slices of about this size to bound worker memory usage.
SLICE_BYTES = 2 << 20


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def places(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run."""
    offsets = run_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def sum_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each run using a 64-bit accumulator. Empty runs sum to 0."""
    sums = np.zeros(len(lengths), np.float64 if values.dtype.kind == "f" else np.int64)
    nonempty = lengths > 0
    sums[nonempty] = np.add.reduceat(
        values, run_offsets(lengths)[:-1][nonempty], dtype=sums.dtype
    )
    return sums


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and run lengths of a string or binary column. Nulls become empty runs."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.empty(0, np.int64)
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize


def to_binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build a binary column with one run of values per row."""
    offsets = pa.array(run_offsets(lengths) * values.itemsize).cast(pa.int32())
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], data]
    )


def to_list(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build a list column with one run of values per row."""
    return pa.ListArray.from_arrays(
        pa.array(run_offsets(lengths)).cast(pa.int32()), values
    )


def encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-negative integers as LEB128, returning the bytes and each value's byte count."""
    sizes = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << shift
    offsets = run_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(positions):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        positions = positions[has_more] + 1
        values = values[has_more] >> 7
    return data, sizes


def decode_varints(data: np.ndarray) -> np.ndarray:
    offsets = np.concatenate([[0], np.flatnonzero(data < 128) + 1])
    starts, sizes = offsets[:-1], np.diff(offsets)
    values = (data[starts] & 127).astype(np.int64)
    for byte_idx in range(1, sizes.max(initial=0)):
        active = np.flatnonzero(sizes > byte_idx)
        values[active] |= (data[starts[active] + byte_idx] & 127).astype(
            np.int64
        ) << 7 * byte_idx
    return values


def split_into_spans(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into contiguous spans with a total size of about `limit` each.

    A span may exceed `limit`, but by less than the size of its last row.
    """
    starts = np.flatnonzero(np.diff(run_offsets(sizes)[:-1] // limit, prepend=-1))
    return [slice(*span) for span in pairwise([*starts.tolist(), len(sizes)])]


def text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `SLICE_BYTES` of `text` each."""
    for batch in batches:
        for span in split_into_spans(from_binary(batch["text"])[1], SLICE_BYTES):
            yield batch[span]
