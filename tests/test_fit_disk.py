"""Tests for the disk usage of matrix factorisation."""

import time

import numpy as np

from shelfwise.operators import block_matrix, latent
from shelfwise.plans.concurrency import for_each_key
from tests import brute_force
from tests.support import pairs_table, rows_of, step_tables


def test_fit_keeps_only_factors_and_reader_counts_on_disk(spark):
    pairs = [(u, f"a{(u + step) % 7}") for u in range(10) for step in (0, 1)]
    existing_tables = step_tables(spark)
    model = latent.fit_factors(pairs_table(spark, pairs))
    assert len(step_tables(spark) - existing_tables) == 2
    sigma = [row[1] for row in rows_of(latent.explained_variance(model))]
    np.testing.assert_allclose(sigma, brute_force.DenseMatrix(pairs).sigma[:6])


def test_large_matrices_are_not_resident_concurrently(spark, monkeypatch):
    monkeypatch.setattr(block_matrix, "MAX_BLOCK_PAIRS", 5)
    logs = ([(u, f"a{u % num_articles}") for u in range(20)] for num_articles in (3, 4))
    matrices = [
        block_matrix.BlockMatrix(pairs_table(spark, pairs), 1) for pairs in logs
    ]
    events = []

    def hold_resident(matrix):
        with matrix.resident():
            events.append("in")
            time.sleep(1)
            events.append("out")

    for_each_key(spark, matrices, hold_resident)
    assert events == ["in", "out", "in", "out"]
