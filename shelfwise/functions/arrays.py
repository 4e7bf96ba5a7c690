"""Arrow/NumPy conversions and sparse matrix helpers for executor-side code."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray

# Small batches keep the temporary arrays of a matrix product in the CPU cache.
CELLS_PER_STACK = 2048
PRODUCTS_PER_BLOCK = 1 << 15

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def flat(list_column: ArrowColumn) -> np.ndarray:
    """Flatten a list column into a 1-D array in row order."""
    return pc.list_flatten(list_column).to_numpy(zero_copy_only=False)


def to_matrix(list_column: ArrowColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    return flat(list_column).reshape(len(list_column), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def mask_to_indices(mask: np.ndarray) -> pa.ListArray:
    """Return the column indices of the true values in each row of a boolean matrix."""
    offsets = np.append(0, mask.sum(axis=1).cumsum()).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.nonzero(mask)[1].astype(np.int32))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    return (starts + lengths - lengths.cumsum()).repeat(lengths) + np.arange(
        lengths.sum()
    )


def split_by_workload(row_costs: np.ndarray, target_cost: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose costs each sum to roughly `target_cost`."""
    starts = np.flatnonzero(
        np.diff((row_costs.cumsum() - row_costs) // target_cost, prepend=-1)
    ).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(row_costs)]))


def find_run_starts(keys: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Return the start index of each run of identical rows. Nulls compare equal."""
    is_start = np.arange(len(keys)) == 0
    for column in keys.columns:
        current, previous = column[1:], column[:-1]
        null_diff = pc.xor(current.is_null(), previous.is_null())
        is_start[1:] |= np.asarray(
            pc.coalesce(pc.not_equal(current, previous), null_diff), bool
        )
    return np.flatnonzero(is_start)


class SparseRows:
    """A CSR-style sparse matrix built from row lengths and row-major column indices and values."""

    def __init__(self, lengths: np.ndarray, columns: np.ndarray, values: np.ndarray):
        self.lengths = lengths
        self.columns = columns
        self.values = values
        self.rows = np.repeat(np.arange(len(lengths)), lengths)
        self._starts = lengths.cumsum() - lengths
        self.squared_norms = np.bincount(self.rows, values**2, len(lengths))
        self._stacks = None

    def _stacked(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Stack equal-length rows into dense batches that NumPy can multiply in one call each."""
        stacks, lengths = [], self.lengths
        by_length = lengths.argsort(kind="stable")
        for bucket in np.split(
            by_length, np.flatnonzero(np.diff(lengths[by_length])) + 1
        ):
            length = lengths[bucket].max(initial=0)
            for rows in np.array_split(
                bucket, 1 + len(bucket) * int(length) // CELLS_PER_STACK
            ):
                entries = self._starts[rows] + np.arange(length)[:, None]
                stacks.append((rows, self.columns[entries], self.values[entries]))
        return stacks

    def __len__(self) -> int:
        return len(self.lengths)

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, using the dtype of `dense`."""
        product = np.empty((len(self), dense.shape[1]), dense.dtype)
        self._stacks = self._stacks or self._stacked()
        for rows, columns, values in self._stacks:
            gathered = dense.take(columns, axis=0)
            product[rows] = np.einsum(
                "sr,srk->rk", values.astype(dense.dtype, copy=False), gathered
            )
        return product

    def row(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the column indices and values of one row."""
        entries = slice(self._starts[index], self._starts[index] + self.lengths[index])
        return self.columns[entries], self.values[entries]

    def as_columns(self, rows: Sequence[int], num_features: int) -> np.ndarray:
        """Transpose the selected rows into a dense `(num_features, len(rows))` matrix."""
        dense = np.zeros((num_features, len(rows)))
        for position, (columns, values) in enumerate(map(self.row, rows)):
            dense[columns, position] = values
        return dense


class SparseColumns:
    """An inverted index of `SparseRows` by column, so products only visit matching entries."""

    def __init__(self, matrix: SparseRows):
        order = matrix.columns.argsort(kind="stable")
        self._height = len(matrix)
        self._columns = matrix.columns[order]
        self._rows = matrix.rows[order]
        self._values = matrix.values[order]

    def products(
        self, queries: SparseRows
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield `(query row, indexed row, dot product)` arrays, only for pairs sharing a column.

        Pairs are sorted and yielded in blocks. A query row is never split across blocks.
        """
        ends = self._columns.searchsorted(queries.columns, "right")
        counts = ends - self._columns.searchsorted(queries.columns)
        block = np.bincount(queries.rows, counts).cumsum() // PRODUCTS_PER_BLOCK
        matched = np.flatnonzero(counts)
        for entries in np.split(
            matched, np.flatnonzero(np.diff(block[queries.rows[matched]])) + 1
        ):
            num_hits = counts[entries]
            hits = (ends[entries] - num_hits.cumsum()).repeat(num_hits) + np.arange(
                num_hits.sum()
            )
            pairs = (
                queries.rows[entries].repeat(num_hits) * self._height + self._rows[hits]
            )
            pairs, inverse = np.unique_inverse(pairs)
            dots = np.bincount(
                inverse, queries.values[entries].repeat(num_hits) * self._values[hits]
            )
            if len(pairs):
                yield *np.divmod(pairs, self._height), dots
