"""Tests for vectorized slice hashing against the `xxhash` library."""

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from shelfwise.llm.slice_hashes import LONG_BYTES, hash_slices


@pytest.mark.parametrize("seed", [0, 42, 2**64 - 1])
@pytest.mark.parametrize("size", [0, 3, 3 * LONG_BYTES, 300])
def test_all_slice_hashes_match_xxh64(seed, size):
    data = np.random.default_rng(size).bytes(size)
    starts, ends = np.triu_indices(size + 1)
    expected = [
        xxh64_intdigest(data[start:end], seed) for start, end in zip(starts, ends)
    ]
    assert hash_slices(data, starts, ends, seed).tolist() == expected


def test_empty_offsets_return_no_hashes():
    empty_offsets = np.empty(0, np.int64)
    assert hash_slices(b"some text", empty_offsets, empty_offsets, 42).tolist() == []
