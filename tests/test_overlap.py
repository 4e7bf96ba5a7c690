"""Tests comparing neighbour search with brute force on logs that stress its optimisations."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.operators import neighbors, overlap, overlap_tiles, panels, set_index
from shelfwise.operators.set_index import SetIndex
from shelfwise.plans import joins, meetings
from tests.brute_force import group_by_key
from tests.support import pairs_table, rows_of, small_table


def blockbusters(rng):
    hot = [
        (u, f"hot{i}")
        for u in range(90)
        for i in range(8)
        if rng.random() < 0.7 / (1 + i / 2)
    ]
    return hot + [(rng.randrange(100), f"a{rng.randrange(50)}") for _ in range(200)]


def copies_and_subsets(rng):
    histories = ["a", "a", "b", "ab", "ab", "ac", "abc", "abcd", "x", "xy"]
    pairs = [
        (user, article) for user in range(150) for article in rng.choice(histories)
    ]
    return pairs + [
        (user, rng.choice("abcdefghij")) for user in range(150, 170) for _ in range(3)
    ]


def crawlers(rng):
    sparse = [(rng.randrange(80), f"a{rng.randrange(60)}") for _ in range(200)]
    return sparse + [
        (user, f"a{i}") for user in (40, 41, 42) for i in range(60 - 9 * (user - 40))
    ]


def brute_force_neighbors(
    histories: dict, user: int, larger_first: bool
) -> list[tuple]:
    overlaps = [
        (u, len(histories[user] & histories[u])) for u in histories if u != user
    ]
    return sorted(
        overlaps, key=lambda o: (-o[1], -len(histories[o[0]]) * larger_first, o[0])
    )


@pytest.fixture(autouse=True)
def low_thresholds(monkeypatch):
    """Lower the thresholds so that small logs exercise the hot-key code paths."""
    for name, value in dict(RARE_HOLDERS=4, PANEL_SETS=2, IDLE_ALLOWANCE=3).items():
        monkeypatch.setattr(overlap, name, value)
    monkeypatch.setattr(set_index, "MAX_ITEMS", 12)
    monkeypatch.setattr(meetings, "TILE_SIDE", 5)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 3)


@pytest.fixture
def work(spark, monkeypatch, low_thresholds):
    """Restore the defaults and return a function that reads and resets row and comparison counts.

    Only tile input and output rows are counted, as no other search step outgrows its input.
    """
    monkeypatch.undo()
    rows, comparisons = (spark.sparkContext.accumulator(0) for _ in range(2))
    best_overlaps = overlap.best_overlaps
    shared_items = overlap_tiles._shared_items

    def spy_best_overlaps(spec, tiles):
        batches = list(best_overlaps(spec, tiles))
        rows.add(len(tiles) + sum(map(len, batches)))
        return batches

    def spy_shared_items(queries, targets):
        for chunk, overlaps in shared_items(queries, targets):
            comparisons.add(overlaps.size)
            yield chunk, overlaps

    def get_and_reset_counts() -> np.ndarray:
        counts, rows.value, comparisons.value = (rows.value, comparisons.value), 0, 0
        return np.array(counts)

    monkeypatch.setattr(overlap, "best_overlaps", spy_best_overlaps)
    monkeypatch.setattr(overlap_tiles, "_shared_items", spy_shared_items)
    return get_and_reset_counts


@pytest.mark.parametrize("larger_first", [False, True])
@pytest.mark.parametrize("make_log", [blockbusters, copies_and_subsets, crawlers])
def test_search_ranking_matches_brute_force(spark, make_log, larger_first):
    pairs = make_log(random.Random(larger_first))
    quota = 4
    histories = group_by_key(pairs)
    nearest = []
    contributors = []
    for u in histories:
        num_added = 0
        for rank, (other, score) in enumerate(
            brute_force_neighbors(histories, u, larger_first), 1
        ):
            if rank <= quota:
                nearest.append((u, rank, other, score))
            if num_added < quota and histories[other] - histories[u]:
                contributors.append((u, num_added, other, score))
            num_added += len(histories[other] - histories[u])

    index = neighbors.index_histories(pairs_table(spark, pairs))
    search = overlap.OverlapSearch(index, quota)
    result_df = search.stand_ins.join(
        search.nearest(larger_first=larger_first), "stand_in"
    )
    assert rows_of(result_df, "id", "rank", "other", "similarity") == sorted(nearest)
    result_df = search.stand_ins.join(
        search.contributors(larger_first=larger_first), "stand_in"
    )
    assert rows_of(result_df, "id", "added_before", "other", "similarity") == sorted(
        contributors
    )


@pytest.mark.parametrize("make_log", [blockbusters, crawlers])
def test_cycle_counting_returns_exact_overlaps(spark, make_log):
    pairs = make_log(random.Random(5))
    seen = group_by_key(pairs)
    overlaps = [(a, b, len(seen[a] & seen[b])) for a in seen for b in seen if a < b]
    expected = sorted(row for row in overlaps if row[2] >= 2)
    assert rows_of(neighbors.user_overlap(pairs_table(spark, pairs))) == expected


def test_ranks_all_other_users_for_single_user(spark):
    pairs = crawlers(random.Random(6))
    users = small_table(spark, [(41,), (41,), (999,)], "user_id bigint")
    result_df = neighbors.similar_users(pairs_table(spark, pairs), 10**6, users=users)
    ranked = enumerate(brute_force_neighbors(group_by_key(pairs), 41, False), 1)
    assert rows_of(result_df.drop("num_interactions")) == [
        (41, rank, *row) for rank, row in ranked
    ]


def test_candidate_pools_grow_until_neighbors_are_near_optimal(spark, monkeypatch):
    monkeypatch.setattr(panels, "MASKED_ARTICLES", 1)
    rng = random.Random(8)
    pairs = [
        (user, f"a{article}")
        for user in range(150)
        for article in rng.sample(range(30), 5)
    ]
    histories = group_by_key(pairs)
    optimal = sum(
        sim
        for u in histories
        for _, sim in brute_force_neighbors(histories, u, False)[:3]
    )
    actual = rows_of(panels.approximate_similar_users(pairs_table(spark, pairs), n=3))
    assert sum(sim for *_, sim in actual) >= 0.9 * optimal


def test_hot_articles_and_crawler_do_not_cause_quadratic_cost(spark, work):
    num_users = 20_000
    readers = spark.range(num_users).selectExpr(
        "id AS user_id",
        "explode(array('pinned', 'featured', string(id div 2))) AS article_id",
    )
    crawler = readers.selectExpr("-1L AS user_id", "article_id").distinct()
    search = overlap.OverlapSearch(neighbors.index_histories(readers.union(crawler)), 3)
    nearest = search.nearest().filter("stand_in = 7777")
    assert rows_of(nearest, "rank", "other", "similarity") == [
        (1, -1, 3),
        (2, 7776, 3),
        (3, 0, 2),
    ]
    assert (work() < (15 * num_users, 500 * num_users)).all()


@pytest.mark.parametrize("make_log", [blockbusters, copies_and_subsets, crawlers])
def test_ranking_is_exact_for_requested_and_query_only_sets(spark, make_log):
    pairs = make_log(random.Random(9))
    histories, expected = group_by_key(pairs), []
    quotas = {user: 1 + user % 5 for user in histories if user % 4 < 2}
    for user, quota in quotas.items():
        candidates = [
            row for row in brute_force_neighbors(histories, user, False) if row[0] % 3
        ]
        expected += [
            (user, rank, *row) for rank, row in enumerate(candidates[:quota], 1)
        ]

    queries = small_table(spark, list(quotas.items()), "id bigint, quota int")
    index = neighbors.index_histories(pairs_table(spark, pairs))
    search = overlap.OverlapSearch(index, 5, queries, guest=F.col("id") % 3 == 0)
    nearest = queries.join(search.stand_ins, "id").join(
        search.nearest().drop("quota"), "stand_in"
    )
    nearest = nearest.filter("rank <= quota")
    assert rows_of(nearest, "id", "rank", "other", "similarity") == sorted(expected)


def test_row_count_scales_linearly_with_users_given_many_popular_articles(spark, work):
    def count_intermediate_rows(num_users: int) -> int:
        sets = spark.range(num_users).selectExpr(
            "id", "explode(sequence(1, 30)) AS item"
        )
        index = SetIndex(sets.filter("pmod(xxhash64(id, item), 10) = 0"))
        overlap.OverlapSearch(index, 3).nearest().count()
        return work()[0]

    baseline_rows = count_intermediate_rows(8000)
    scaled_rows = count_intermediate_rows(16_000)
    assert scaled_rows < 2.3 * baseline_rows < 60 * 8000


def long_tailed_matrix(users: int) -> np.ndarray:
    """Generate a binary user-article matrix with long-tailed article popularity.

    The 714 articles have weights 1 / (rank + 12). User activity is log-normal with a median of 3.
    """
    rng = np.random.default_rng(users)
    weights = 1 / (np.arange(714) + 13)
    user_ids = np.arange(users).repeat(
        np.ceil(rng.lognormal(np.log(2.5), 1.3, users)).astype(int)
    )
    matrix = np.zeros((users, 714), np.float32)
    matrix[user_ids, rng.choice(714, len(user_ids), p=weights / weights.sum())] = 1
    return matrix


def test_cost_scales_near_linearly_with_users_on_long_tailed_log(spark, work):
    counts = []
    for num_users in (5000, 10_000, 20_000):
        matrix = long_tailed_matrix(num_users)
        pairs = pairs_table(
            spark, [(u, str(a)) for u, a in np.argwhere(matrix).tolist()]
        )
        actual = np.array(
            rows_of(neighbors.similar_users(pairs), "user_id", "rank", "neighbor_id")
        )
        counts.append(work())

        sampled_users = np.arange(0, num_users, num_users // 500)
        overlaps = matrix[sampled_users] @ matrix.T
        overlaps[np.arange(500), sampled_users] = -1
        expected = (-overlaps).argsort(axis=1, kind="stable")[:, :10]
        assert np.array_equal(
            actual[:, 2].reshape(num_users, 10)[sampled_users], expected
        )
    row_growth, comparison_growth = np.divide(counts[1:], counts[:-1]).max(axis=0)
    assert row_growth < 2.5 and comparison_growth < 2.5


def test_splitting_large_groups_reduces_intermediate_rows(spark, work, monkeypatch):
    monkeypatch.setattr(meetings, "TILE_SIDE", 64)
    sets = spark.range(6000).selectExpr("id", "explode(sequence(1, 24)) AS item")
    index = SetIndex(sets.filter("pmod(xxhash64(id, item), 8) = 0"))
    split_result, (split_rows, _) = (
        rows_of(overlap.OverlapSearch(index, 3).nearest()),
        work(),
    )
    monkeypatch.setattr(overlap, "groups_to_split", lambda *_: None)
    assert rows_of(overlap.OverlapSearch(index, 3).nearest()) == split_result
    assert split_rows < 0.7 * work()[0]


def test_skips_comparisons_for_unrequested_sets(spark, work):
    sets = spark.range(2000).selectExpr(
        "id", "explode(array(id % 20, 20 + id % 20, -id)) AS item"
    )
    queries = small_table(spark, [(7, 3)], "id bigint, quota int")
    nearest = overlap.OverlapSearch(
        SetIndex(sets.distinct(), queries), 3, queries
    ).nearest()
    assert rows_of(nearest.filter("stand_in = 7"), "other") == [(27,), (47,), (67,)]
    assert work()[1] < 2 * 99
