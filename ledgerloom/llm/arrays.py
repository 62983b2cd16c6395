"""Executor-side NumPy and Arrow helpers. Ragged data is stored as a flat array plus offsets, as in Arrow."""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def release_memory() -> None:
    """Return freed memory to the OS. Python workers are reused and would otherwise stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed += 0x9E3779B97F4A7C15
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def segment_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every segment."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows with equal keys."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def search_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``queries`` found in ``sorted_values``, and the index of each match in that array."""
    indices = np.searchsorted(sorted_values, queries)
    found = (
        sorted_values.take(indices, mode="clip") == queries
        if len(sorted_values)
        else np.zeros(len(queries), bool)
    )
    return found, indices[found]


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with total weight at most ``max_weight``. An oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def columns(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays. The columns must not contain nulls."""
    return [table[name].to_numpy(zero_copy_only=False) for name in names]


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def flatten_binary(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a binary column, which must not contain nulls."""
    array = _combine_chunks(column.cast(pa.large_binary()))
    if not len(array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(array) + 1, 8 * array.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list lengths of a list column, which must not contain nulls."""
    array = _combine_chunks(column)
    return array.flatten().to_numpy(), array.value_lengths().to_numpy()


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one value per segment of ``data``, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets * data.itemsize),
        pa.py_buffer(data.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def struct_list_array(
    lengths: Sequence[int] | np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build an array of struct lists from the list lengths and flat field arrays."""
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), struct_array(**fields))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``max_bytes`` in the binary ``column``, or is a single row."""
    release_memory()
    for batch in batches:
        for row_slice in slice_by_weight(
            np.diff(flatten_binary(batch[column])[1]), max_bytes
        ):
            yield batch[row_slice]


def coalesce_batches(
    batches: Iterable[tuple[np.ndarray, ...]], min_rows: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Concatenate tuples of column arrays into batches of at least ``min_rows`` rows. The last may be smaller."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch[0])
        if buffered_rows >= min_rows:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield tuple(map(np.concatenate, zip(*buffer)))
