"""NumPy and Arrow helpers shared by the tasks of several operators.

A *ragged* array is a flat array with ``offsets``, where row ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(offsets[-1])
    return values


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_lengths(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(mark_run_starts(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return a column as a single contiguous Arrow array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a numeric or boolean column without nulls to a NumPy array."""
    return column.to_numpy(zero_copy_only=False)


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length numeric lists to a matrix with one row per list."""
    return numbers(pc.list_flatten(lists)).reshape(len(lists), -1)


def to_ragged_bytes(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary column without nulls to a ragged byte array."""
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = combine_chunks(column.cast(pa.large_binary()))
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize a ragged array to a binary column, avoiding per-element overhead in Spark."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [None, pa.py_buffer(offsets * row_bytes), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_blobs(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a ``to_blobs`` column into flattened values and their offsets."""
    data, offsets = to_ragged_bytes(column)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def sliding_byte_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view whose element ``i`` is the ``dtype`` value starting at byte ``i``."""
    n_values = max(len(data) - np.dtype(dtype).itemsize + 1, 0)
    return np.ndarray(n_values, dtype, data, strides=(1,))


def slice_by_bytes(column: pa.Array | pa.ChunkedArray, n_bytes: int) -> Iterator[slice]:
    """Split a string or binary column into row slices of about ``n_bytes`` each."""
    _, offsets = to_ragged_bytes(column)
    starts, _ = run_lengths(offsets[:-1] // n_bytes)
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(column)]))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer key column so that no group spans two batches."""
    pending = []
    for batch in batches:
        last_group_start = int(run_lengths(numbers(batch[key]))[0][-1])
        if last_group_start or (pending and pending[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
