"""Tests for the packed shingle index against pure Python posting lists."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfwise.functions.arrays import mix64
from shelfwise.llm.shingle_index import ShingleIndex
from shelfwise.llm.storage import PACKED_ROW_GROUP_BYTES, checkpoint_packed
from shelfwise.plans.lineage import small_table
from tests.support import rows_of

WIDTH = 12
EVERYWHERE, *OTHERS = mix64(np.arange(1, 3001, dtype=np.uint64)).view(np.int64).tolist()
# Segment `n` has document ID `n // 2` and contains the common shingle up to three times.
TEXTS = [
    [EVERYWHERE] * (1 + n % 3) + random.Random(n).sample(OTHERS, WIDTH)
    for n in range(600)
]


@pytest.fixture(scope="module")
def index(spark):
    rows = [
        (n // 50, n, n // 2, 0, len(text), np.array(text).tobytes())
        for n, text in enumerate(TEXTS)
    ]
    schema = "block long, stretch long, id long, first long, end long, shingles binary"
    return ShingleIndex(small_table(spark, rows, schema), WIDTH)


def test_large_sample_size_returns_all_postings_of_shared_shingles(spark, index):
    probe_shingles = [EVERYWHERE, *OTHERS[::2]]
    expected = []
    for shingle in probe_shingles:
        postings = [n for n, text in enumerate(TEXTS) if shingle in text]
        if len({n // 2 for n in postings}) > 1:
            expected += [(shingle, n, n // 2, WIDTH - n % 3) for n in postings]
    probes = small_table(
        spark, [(shingle,) for shingle in probe_shingles * 2], "shingle long"
    )
    assert rows_of(index.offers(probes, len(TEXTS))) == sorted(expected)


def test_frequent_shingle_returns_first_posting_and_a_sample(spark, index):
    candidates = rows_of(
        index.offers(small_table(spark, [(EVERYWHERE,)], "shingle long"), 40)
    )
    assert candidates[0] == (EVERYWHERE, 0, 0, WIDTH) and 10 < len(candidates) < 80


def test_packed_checkpoint_limits_row_group_bytes(spark):
    rng = random.Random(1)
    size = PACKED_ROW_GROUP_BYTES // 4
    rows = [(n, rng.randbytes(size) if n else None) for n in range(24)]
    checkpointed_df = checkpoint_packed(
        small_table(spark, rows, "n long, numbers binary").coalesce(1)
    )
    assert rows_of(checkpointed_df) == rows
    (footer,) = map(pq.read_metadata, checkpointed_df.inputFiles())
    sizes = [
        footer.row_group(group).total_byte_size
        for group in range(footer.num_row_groups)
    ]
    assert max(sizes) < 2 * PACKED_ROW_GROUP_BYTES
