"""Tests that a long history is not replicated in full to each of its article groups."""

import random

import pytest

from shelfwise.functions.arrays import flat
from shelfwise.operators import overlap
from shelfwise.operators.collaborative import BASIC, IMPROVED, CollaborativeModel
from tests.brute_force import group_by_key
from tests.support import pairs_table, rows_of
from tests.test_overlap import brute_force_neighbors


@pytest.mark.parametrize("strategy", [BASIC, IMPROVED])
def test_history_pruning_reduces_shuffle_and_preserves_walks(
    spark, monkeypatch, strategy
):
    shuffled_items = spark.sparkContext.accumulator(0)
    best_overlaps = overlap.best_overlaps

    def spy_best_overlaps(spec, tiles):
        shuffled_items.add(len(flat(tiles["items"])))
        return best_overlaps(spec, tiles)

    monkeypatch.setattr(overlap, "best_overlaps", spy_best_overlaps)
    rng = random.Random(0)
    pairs = [
        (u, f"a{a}")
        for u in range(60)
        for a in rng.sample(range(50), rng.randint(1, 48))
    ]
    histories, expected = group_by_key(pairs), []
    for user in histories:
        budget = 10 * strategy.budget_per_entry
        for other, similarity in brute_force_neighbors(
            histories, user, strategy.well_read_first
        ):
            if budget > 0 and similarity < len(histories[other]):
                expected.append((user, other, similarity))
                budget -= len(histories[other]) - similarity
    walks = CollaborativeModel.of_log(pairs_table(spark, pairs)).walks(strategy)
    assert rows_of(walks, "user_id", "neighbor_id", "similarity") == sorted(expected)
    assert shuffled_items.value < 0.6 * sum(
        len(articles) ** 2 for articles in histories.values()
    )
