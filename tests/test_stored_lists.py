"""Storing recommendations for a stream does not reshuffle them."""

from shelfwise.operators import collaborative
from shelfwise.sources.store import StoredTable
from shelfwise.streaming.serving import StoredLists
from tests.support import pairs_table, rows_of, shuffled_bytes


def test_adding_users_without_recs_does_not_reshuffle_recs(
    spark, store, configure, monkeypatch
):
    settings = {"classic.shuffleDependency.fileCleanup.enabled": "false"}
    configure(settings | {"autoBroadcastJoinThreshold": "-1"})
    recs_df = spark.range(30_000).selectExpr(
        "id % 3 AS user_id",
        "int(id DIV 3 + 1) AS rank",
        "string(id) AS article_id",
        "id AS views",
    )
    writes, shuffle_sizes = [], []

    def fake_replace(table, df):
        shuffle_sizes.append(shuffled_bytes(spark, lambda: writes.append(rows_of(df))))

    monkeypatch.setattr(collaborative, "recommend", lambda log, users: recs_df)
    monkeypatch.setattr(StoredTable, "replace", fake_replace)
    StoredLists(store).refresh(pairs_table(spark, [(u, "a") for u in range(4)]))
    assert writes[-1] == [*rows_of(recs_df), (3, None, None, None)]
    assert shuffle_sizes[-1] < 30_000
