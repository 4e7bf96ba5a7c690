"""Dense vector search shuffles a query once per group of cells rather than once per probed cell."""

import numpy as np
import pytest

from shelfwise.operators import vector_search, vector_tiles
from tests.support import rows_of
from tests.test_factors import vector_table


def test_query_is_shuffled_once_regardless_of_cells_probed(spark, monkeypatch):
    shuffled_queries = spark.sparkContext.accumulator(0)
    original_run = vector_tiles._run

    def run_spy(search, queries, targets):
        shuffled_queries.add(len(queries))
        return original_run(search, queries, targets)

    monkeypatch.setattr(vector_tiles, "_run", run_spy)
    vectors = np.random.default_rng(0).normal(size=(1000, 32))
    result_df = vector_search.nearest_by_cosine_approx(
        vector_table(spark, vectors, "id"), 5
    )
    shuffled_queries.value = 0
    assert len(rows_of(result_df)) == 5 * len(vectors)
    assert shuffled_queries.value == len(vectors)
