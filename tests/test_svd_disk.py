"""Tests for shuffle volume between SVD blocks and for shuffle file cleanup."""

import numpy as np
import pyarrow as pa
import pytest

from shelfwise.operators import block_matrix, svd
from shelfwise.operators.block_matrix import BlockMatrix
from shelfwise.plans.lineage import SHUFFLE_CLEANUP_KEY, freeing_shuffles, materialize
from tests import brute_force
from tests.support import eventually, pairs_table, rows_of, shuffle_files


def generate_user_article_pairs(num_users: int) -> list[tuple]:
    rng = np.random.default_rng(7)
    return [
        (u, f"a{u % 4 * 30 + a}")
        for u in range(num_users)
        for a in rng.integers(30, size=5)
    ]


def test_materialize_removes_shuffle_files_when_session_cleanup_is_disabled(
    spark, configure
):
    configure({"classic.shuffleDependency.fileCleanup.enabled": "false"})
    files_before = shuffle_files(spark)
    materialize(spark.range(1000).repartition(3))
    assert eventually(lambda: shuffle_files(spark) <= files_before)
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "false"


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_context_exits(
    spark, configure
):
    configure({"classic.shuffleDependency.fileCleanup.enabled": "false"})
    first_context = freeing_shuffles(spark)
    first_context.__enter__()
    with freeing_shuffles(spark):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "false"


@pytest.mark.parametrize(("width", "crawled"), [(7, 0), (2, 900)])
def test_splitting_blocks_into_strips_preserves_products(spark, width, crawled):
    pairs_df = pairs_table(
        spark,
        generate_user_article_pairs(200) + [(-1, f"a{a}") for a in range(crawled)],
    )
    unsplit, split = (
        BlockMatrix(pairs_df, 2, strips).random_basis(width, 0) for strips in (1, 3)
    )
    np.testing.assert_allclose(split.products, unsplit.products)


def test_large_matrix_uses_few_blocks_and_one_product_per_query(spark, monkeypatch):
    cogroup_counts = []

    def materialize_spy(df):
        cogroup_counts.append(
            df._jdf.queryExecution().analyzed().toString().count("CoGroups")
        )
        return materialize(df)

    monkeypatch.setattr(block_matrix, "MAX_BLOCK_PAIRS", 250)
    monkeypatch.setattr(block_matrix, "materialize", materialize_spy)
    pairs = generate_user_article_pairs(400)
    assert BlockMatrix(pairs_table(spark, pairs)).shape == (4, 1)
    sigma, _ = svd.truncated_svd(pairs_table(spark, pairs), 4)
    np.testing.assert_allclose(
        sigma, brute_force.DenseMatrix(pairs).sigma[:4], rtol=1e-4
    )
    assert max(cogroup_counts) == 3


def test_large_matrix_shuffles_under_a_third_of_the_bytes_for_same_factors(
    spark, monkeypatch
):
    payload_bytes = spark.sparkContext.accumulator(0)
    original_relay = block_matrix._relay

    def relay_spy(block_fn, width, block, messages):
        payload_bytes.add(messages["payload"].nbytes)
        return original_relay(block_fn, width, block, messages)

    monkeypatch.setattr(block_matrix, "_relay", relay_spy)
    pairs_df = pairs_table(
        spark,
        generate_user_article_pairs(400) + [(900, "a0"), (900, "far"), (901, "island")],
    )
    payload_sizes, cosines = [], []
    for max_block_pairs in (500_000, 250):
        monkeypatch.setattr(block_matrix, "MAX_BLOCK_PAIRS", max_block_pairs)
        payload_bytes.value = 0
        _, factors_df = svd.truncated_svd(pairs_df, 4, blocks=3)
        unit_vectors = brute_force.normalize_rows(
            np.array([row[1] for row in rows_of(factors_df)])
        )
        payload_sizes.append(payload_bytes.value)
        cosines.append(unit_vectors @ unit_vectors.T)
    assert payload_sizes[1] < payload_sizes[0] / 3
    np.testing.assert_allclose(*cosines, atol=2e-3)


def test_half_precision_packing_preserves_relative_accuracy_at_any_scale():
    rows = np.random.default_rng(0).uniform(0.01, 1, (4, 5)) * [
        [1e20],
        [-1],
        [1e-25],
        [0],
    ]
    packed = pa.array([block_matrix._pack_half_precision(rows.astype(np.float32))])
    np.testing.assert_allclose(block_matrix._unpack(packed, 4, 5), rows, rtol=5e-4)


def test_rounding_adds_no_components_to_large_low_rank_matrix(spark, monkeypatch):
    monkeypatch.setattr(block_matrix, "MAX_BLOCK_PAIRS", 250)
    pairs = [(u, f"a{u % 3}-{a}") for u in range(30) for a in range(20 + 5 * (u % 3))]
    sigma, _ = svd.truncated_svd(pairs_table(spark, pairs), 6, blocks=2)
    np.testing.assert_allclose(sigma**2, [300, 250, 200])
