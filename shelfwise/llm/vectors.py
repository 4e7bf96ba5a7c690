"""NumPy and Arrow array utilities for code that runs on executors."""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def bounds_of(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive ranges of the given lengths, plus the end offset."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = bounds_of(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = reduce(
        np.logical_or, (column[1:] != column[:-1] for column in columns)
    )
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def column_to_numpy(
    column: pa.Array, dtype: np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary column to a flat array of `dtype` values and its row offsets."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets_buffer, data_buffer = column.buffers()
    byte_offsets = np.frombuffer(offsets_buffer, np.int64)[column.offset :][
        : len(column) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def numpy_to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from flat values and row offsets. Inverse of `column_to_numpy`."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def chunk_slices(column: pa.Array, chunk_bytes: int = 1 << 20) -> Iterator[slice]:
    """Return row slices that split a string or binary column into chunks of about `chunk_bytes`."""
    _, offsets = column_to_numpy(column)
    chunk_starts = np.flatnonzero(
        np.diff(offsets[:-1] // chunk_bytes, prepend=-1)
    ).tolist()
    return (slice(*bounds) for bounds in pairwise([*chunk_starts, len(column)]))
