"""Tests that audience search avoids a cross join of multi-title profiles and new articles."""

import numpy as np

from shelfwise.operators import audiences, title_search
from tests import brute_force
from tests.support import pairs_table, rows_of, small_table

SCHEMA = "article_id string, terms array<int>, raw array<double>, length double"


def title_vectors(spark, prefix: str, weights: np.ndarray):
    rows = [
        (
            f"{prefix}{n:02}",
            np.flatnonzero(w).tolist(),
            w[w > 0].tolist(),
            float(np.linalg.norm(w)),
        )
        for n, w in enumerate(weights)
    ]
    return small_table(spark, rows, SCHEMA)


def test_short_profiles_with_common_term_avoid_cross_join(spark, monkeypatch):
    candidate_counts = []
    original_by_subsets = title_search._by_subsets

    def spy_by_subsets(*args):
        candidate_counts.append((candidates := original_by_subsets(*args)).count())
        return candidates

    monkeypatch.setattr(title_search, "_by_subsets", spy_by_subsets)
    rng = np.random.default_rng(0)
    titles = np.column_stack([np.ones(20), np.diag(rng.uniform(1, 3, 20))])
    new_titles = titles[:10] + np.roll(titles, 1, axis=0)[:10] / 3
    histories = [sorted({a, b}) for a in range(20) for b in range(a + 1)]
    pairs = pairs_table(
        spark, [(u, f"a{a:02}") for u, seen in enumerate(histories) for a in seen]
    )
    result_df = audiences.recommend_readers(
        title_vectors(spark, "new", new_titles),
        title_vectors(spark, "a", titles),
        pairs,
        3,
    )

    profiles = np.array(
        [brute_force.normalize_rows(titles)[seen].sum(axis=0) for seen in histories]
    )
    cosines = (
        brute_force.normalize_rows(new_titles) @ brute_force.normalize_rows(profiles).T
    )
    assert rows_of(result_df, "article_id", "rank", "user_id") == [
        (f"new{n:02}", rank, user)
        for n, row in enumerate(cosines)
        for rank, user in enumerate(brute_force.argsort_descending(row)[:3], 1)
    ]
    assert sum(candidate_counts) < cosines.size / 10
