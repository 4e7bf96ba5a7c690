"""Tests that content scores are aggregated in bounded tasks without changing recommendations."""

import numpy as np

from shelfwise.operators import content
from tests import brute_force
from tests.support import pairs_table, rows_of
from tests.test_audiences import title_vectors


def test_long_history_is_scored_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(content, "VOTES_PER_TASK", 12)
    titles = np.random.default_rng(1).uniform(0.1, 1, (30, 3))
    cosines = brute_force.normalize_rows(titles) @ brute_force.normalize_rows(
        titles
    ).T - np.eye(30)
    top_cosines = np.where(cosines >= np.sort(cosines)[:, -3:-2], cosines, 0)
    histories = [list(range(0, 30, 2)), [1, 2], [5]]
    expected = []
    for user, seen in enumerate(histories):
        scores = top_cosines[seen].sum(axis=0)
        ranked = [
            a
            for a in brute_force.argsort_descending(scores)
            if scores[a] > 0 and a not in seen
        ]
        expected += [(user, rank, f"a{a:02}") for rank, a in enumerate(ranked[:3], 1)]

    pairs = pairs_table(
        spark, [(u, f"a{a:02}") for u, seen in enumerate(histories) for a in seen]
    )
    recommendations = content.recommend(title_vectors(spark, "a", titles), pairs, 3)
    assert rows_of(recommendations, "user_id", "rank", "article_id") == expected
    assert recommendations.rdd.getNumPartitions() == 5
