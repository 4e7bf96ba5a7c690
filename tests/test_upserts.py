"""An upsert shuffles little more than the rows that it replaces."""

import pytest

from shelfwise.plans import joins
from tests.support import rows_of, shuffled_bytes


def test_untouched_rows_are_not_shuffled(spark, store, configure):
    settings = {"classic.shuffleDependency.fileCleanup.enabled": "false"}
    configure(settings | {"autoBroadcastJoinThreshold": "-1"})
    table = store.table("wide")
    table.replace(spark.range(20_000).selectExpr("id", "sha2(string(id), 256) AS text"))
    updates_df = spark.range(19_900, 20_100).selectExpr("id", "'new' AS text")
    assert (
        shuffled_bytes(spark, lambda: table.upsert(updates_df, ["id"]))
        < 20_000 * 64 / 5
    )
    assert table.read().count() == 20_100
    assert rows_of(table.read().filter("id >= 19900")) == rows_of(updates_df)


@pytest.mark.parametrize(
    ("kind", "words"), [("long", 1), ("long", 1000), ("int", 1000)]
)
def test_prefiltered_joins_match_plain_semi_and_anti_joins(
    spark, monkeypatch, kind, words
):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", words)
    df = spark.range(600).selectExpr("nullif(id % 300, 7) AS key", "id % 2 AS value")
    keys_df = spark.range(80).selectExpr(
        f"cast(nullif(id % 40 * 9, 0) AS {kind}) AS key"
    )
    for join_fn, how in (
        (joins.with_keys_of, "left_semi"),
        (joins.without_keys_of, "left_anti"),
    ):
        assert rows_of(join_fn(df, keys_df, ["key"])) == rows_of(
            df.join(keys_df, "key", how)
        )
