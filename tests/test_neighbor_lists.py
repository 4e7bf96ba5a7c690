"""Tests that final neighbour lists are not reshuffled into the session's few partitions."""

from shelfwise.operators import neighbors
from tests.brute_force import group_by_key
from tests.support import pairs_table, rows_of, shuffled_bytes
from tests.test_overlap import brute_force_neighbors


def test_neighbor_lists_are_reshuffled_only_for_duplicate_histories(spark, configure):
    settings = {"classic.shuffleDependency.fileCleanup.enabled": "false"}
    configure(settings | {"autoBroadcastJoinThreshold": "-1"})
    pairs = [
        (u, f"a{(u + step) % 400}") for u in range(400) for step in range(2 + u % 3)
    ]
    pairs += [(u, "a0") for u in range(400, 430)]
    result_df = neighbors.similar_users(pairs_table(spark, pairs), 10, True)
    actual = []
    columns = "user_id", "rank", "neighbor_id", "similarity"
    shuffle_size = shuffled_bytes(
        spark, lambda: actual.extend(rows_of(result_df, *columns))
    )
    histories = group_by_key(pairs)
    top_n = {
        u: brute_force_neighbors(histories, u, True)[:10] for u in sorted(histories)
    }
    assert actual == [
        (u, rank, *match) for u in top_n for rank, match in enumerate(top_n[u], 1)
    ]
    assert shuffle_size < len(actual)
