"""Property-based tests comparing the sparse matrix helpers with dense NumPy operations."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from shelfwise.functions.arrays import SparseColumns, SparseRows, mask_to_indices

MATRICES = arrays(
    float,
    array_shapes(min_dims=2, max_dims=2),
    elements=st.sampled_from([0.0, 0.0, 1.0, -2.5]),
)


@settings(deadline=None, database=None)
@given(MATRICES)
def test_sparse_operations_match_dense(dense):
    mask = dense != 0
    sparse = SparseRows(mask.sum(axis=1), np.nonzero(mask)[1], dense[mask])
    products = dense @ dense.T
    assert np.array_equal(sparse.as_columns(range(len(dense)), dense.shape[1]), dense.T)
    assert np.array_equal(sparse @ dense.T, products)
    actual = [
        entry
        for block in SparseColumns(sparse).products(sparse)
        for entry in zip(*block)
    ]
    assert actual == [(i, j, products[i, j]) for i, j in np.argwhere(mask @ mask.T)]
    assert np.array_equal(sparse.squared_norms, products.diagonal())
    assert mask_to_indices(mask).to_pylist() == [
        np.flatnonzero(row).tolist() for row in mask
    ]
