"""Tests that candidate generation does not shuffle a neighbour's long history once per user."""

from shelfwise.operators.collaborative import CollaborativeModel
from tests.support import pairs_table, rows_of, shuffled_bytes


def test_last_neighbor_history_is_exploded_after_shuffles(spark, configure):
    settings = {"classic.shuffleDependency.fileCleanup.enabled": "false"}
    configure(settings | {"autoBroadcastJoinThreshold": "-1"})
    users, articles = range(1, 151), range(900)
    pairs = pairs_table(
        spark, [(0, f"a{a}") for a in articles] + [(u, f"a{u}") for u in users]
    )
    candidates = CollaborativeModel.of_log(pairs).candidates()
    actual = []
    shuffle_size = shuffled_bytes(spark, lambda: actual.extend(rows_of(candidates)))
    assert actual == sorted(
        (u, f"a{a}", 1, 0, 1) for u in users for a in articles if a != u
    )
    assert shuffle_size < 2 * len(actual)
