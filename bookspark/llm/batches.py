"""Helpers for converting between Arrow batches and flat NumPy arrays inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

ROW_OVERHEAD_BYTES = 64


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Batches:
    """Slice batches so that a string or binary column holds at most ``max_bytes`` plus one value."""
    for batch in batches:
        row_sizes = pc.binary_length(batch[column]).to_numpy()
        yield from slice_batch_by_size(batch, row_sizes, max_bytes)


def slice_batch_by_size(
    batch: pa.RecordBatch, row_sizes: np.ndarray, max_bytes: int
) -> Batches:
    """Split a batch into slices of about ``max_bytes``, given the size of each row."""
    cumulative_sizes = np.cumsum(row_sizes + ROW_OVERHEAD_BYTES, dtype=np.int64)
    for start, stop in pairwise(
        [*run_starts(cumulative_sizes // max_bytes), len(batch)]
    ):
        yield batch.slice(start, stop - start)
    # Python workers are reused across tasks, and Arrow would otherwise retain their peak memory.
    pa.default_memory_pool().release_unused()


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets of its values."""
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())
    if offsets[-1] == 0:
        return np.empty(0, np.uint8), offsets
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    start_offset = np.frombuffer(offsets_buffer, np.int64)[values.offset]
    return np.frombuffer(data_buffer, np.uint8, offsets[-1], start_offset), offsets


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at offsets measured in elements, not bytes."""
    byte_offsets = (offsets * data.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array by splitting ``values`` at the given offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def align_batches_to_groups(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rebatch input sorted by ``key`` so that no group spans batches; group size must be bounded."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = run_starts(batch[key].to_numpy())[-1]
        if last_group_start > 0:
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)
