"""Resize a task's Arrow batches for NumPy processing, with zero-copy conversion between the two."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Sized so that the arrays derived from a slice of text fit in the CPU cache.
SLICE_BYTES = 1 << 19


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``target_bytes`` in their ``text`` column.

    Unused Arrow pool memory is released after each batch; otherwise an idle worker would retain its peak memory.
    """
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in pairwise(
            find_run_offsets(lengths_to_offsets(lengths)[:-1] // target_bytes)
        ):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch so that no group spans two batches. The input must be sorted by the integer column ``key``."""
    pending = None
    for batch in batches:
        if pending is not None:
            batch = pa.concat_batches([pending, batch])
        if batch.num_rows:
            last_group_start = find_run_offsets(batch[key].to_numpy())[-2]
            pending = batch.slice(last_group_start)
            if last_group_start:
                yield batch.slice(0, last_group_start)
    if pending is not None:
        yield pending


def flatten_strings(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets; nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of all lists and their offsets."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build one binary value from the raw bytes of each segment of ``values``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build one list from each segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit the runs in which all ``keys`` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment of ``values``. The segments must cover the whole array; empty ones sum to 0."""
    is_nonempty = offsets[1:] > offsets[:-1]
    totals = np.zeros(len(is_nonempty), dtype)
    totals[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=dtype
    )
    return totals


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any of the half-open intervals."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0
