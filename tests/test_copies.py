"""Tests that deduplication does not shuffle all vectors into the session's few partitions."""

import numpy as np

from shelfwise.operators import vector_search
from tests.support import rows_of, shuffled_bytes
from tests.test_factors import vector_table


def test_unique_vectors_are_not_shuffled(spark, configure):
    settings = {"classic.shuffleDependency.fileCleanup.enabled": "false"}
    configure(settings | {"autoBroadcastJoinThreshold": "-1"})
    vectors = np.random.default_rng(0).normal(size=(500, 64))
    vectors[:4] = vectors[0]

    def stub_search(queries, targets):
        assert (queries.count(), targets.count()) == (497, 498)
        return queries.selectExpr(
            "id", "1 AS rank", "id + 1000 AS other", "0D AS score"
        )

    vectors_df = vector_table(spark, vectors, "id")
    actual = []
    result_df = vector_search._search_unit_vectors(vectors_df, 1, stub_search, None)
    shuffle_size = shuffled_bytes(
        spark, lambda: actual.extend(rows_of(result_df, "id", "other"))
    )
    assert actual == [(i, 1000 + i * (i >= 4)) for i in range(500)]
    assert shuffle_size < vectors.nbytes / 4
