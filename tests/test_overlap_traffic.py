"""Tests for the data that neighbour search shuffles to popular article groups."""

from shelfwise.functions.arrays import flat
from shelfwise.operators import neighbors, overlap
from tests.support import pairs_table, rows_of


def test_rare_articles_are_not_shuffled_to_popular_article_groups(spark, monkeypatch):
    shuffled_rare_items = spark.sparkContext.accumulator(0)
    best_overlaps = overlap.best_overlaps
    min_popular_code = overlap.first_code_above(overlap.RARE_HOLDERS)

    def spy_best_overlaps(spec, tiles):
        shuffled_rare_items.add(int((flat(tiles["items"]) < min_popular_code).sum()))
        return best_overlaps(spec, tiles)

    monkeypatch.setattr(overlap, "best_overlaps", spy_best_overlaps)
    # Every user reads the same three articles, plus two shared with exactly one other user.
    pairs = [
        (u, a) for u in range(300) for a in ("x", "y", "z", f"a{u // 2}", f"b{u // 2}")
    ]
    result_df = neighbors.similar_users(pairs_table(spark, pairs), 2)
    expected = [
        row for u in range(300) for row in ((u, 1, u ^ 1, 5), (u, 2, 2 * (u < 2), 3))
    ]
    assert (
        rows_of(result_df, "user_id", "rank", "neighbor_id", "similarity") == expected
    )
    assert shuffled_rare_items.value == 300 * 2 * 2
