"""Tests that panel search returns exact similarities however comparisons are partitioned."""

import random

from shelfwise.operators import panels
from tests.brute_force import group_by_key
from tests.support import pairs_table, rows_of
from tests.test_overlap import blockbusters, crawlers


def test_similarity_counts_articles_whose_candidate_pool_excludes_neighbor(
    spark, monkeypatch
):
    monkeypatch.setattr(panels, "MASKED_ARTICLES", 2)
    pairs = blockbusters(random.Random(3)) + crawlers(random.Random(4))
    histories = group_by_key(pairs)
    cells = panels._cells(pairs_table(spark, pairs))
    candidate_pools = panels._Panels(cells, 5)
    baseline = rows_of(candidate_pools.neighbors(cells, 6))
    assert {user for user, *_ in baseline} == set(histories)
    assert baseline == [
        (a, b, len(histories[a] & histories[b])) for a, b, _ in baseline
    ]

    monkeypatch.setattr(panels, "MEETINGS_PER_TASK", 150)
    assert rows_of(candidate_pools.neighbors(cells, 6)) == baseline
