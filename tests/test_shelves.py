"""Query replication in the approximate search when the targets span many shards."""

import numpy as np
import pytest

from shelfwise.operators import vector_search, vector_tiles
from tests import brute_force
from tests.support import rows_of
from tests.test_factors import top_five, vector_table


@pytest.mark.parametrize(("dimensions", "copies"), [(3, 1.8), (32, 7)])
def test_query_is_replicated_to_few_shards(spark, monkeypatch, dimensions, copies):
    shuffled_queries = spark.sparkContext.accumulator(0)
    original_run = vector_tiles._run

    def run_spy(search, queries, targets):
        shuffled_queries.add(len(queries))
        return original_run(search, queries, targets)

    monkeypatch.setattr(vector_tiles, "_run", run_spy)
    monkeypatch.setattr(vector_tiles, "TILE_WIDTH", 8)
    vectors = np.random.default_rng(0).normal(size=(1100, dimensions))
    result_df = vector_search.nearest_by_cosine_approx(
        vector_table(spark, vectors, "id"), 5
    )
    shuffled_queries.value = 0
    cosines = (
        brute_force.normalize_rows(vectors) @ brute_force.normalize_rows(vectors).T
    )
    np.fill_diagonal(cosines, -np.inf)
    exact_pairs = {(i, j) for i, _, j in top_five(cosines)}
    assert len(exact_pairs & set(rows_of(result_df, "id", "other"))) >= 0.9 * len(
        exact_pairs
    )
    assert shuffled_queries.value <= copies * len(vectors)
