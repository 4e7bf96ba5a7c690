"""Tests for the shared query plan helpers: rankings, joins and intermediate tables."""

import random
from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import joins, ranking
from shelfwise.plans.concurrency import run_concurrently
from shelfwise.plans.lineage import (
    materialize,
    materialize_all,
    release,
    get_checkpoint_dir,
    temporary_steps,
)
from tests.support import rows_of, small_table


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_running_totals_accumulate_hot_key_across_partitions(spark, configure):
    configure(
        {"shuffle.partitions": "9", "adaptive.coalescePartitions.enabled": "false"}
    )
    rng = random.Random(1)
    rows = [
        (i, rng.choice(["hot", "hot", None, f"k{i % 7}"]), rng.randint(-3, 9))
        for i in range(400)
    ]
    df = small_table(spark, rows, "i int, key string, amount int")
    totals, expected = Counter(), []
    for i, key, amount in reversed(rows):
        totals[key] += amount
        expected.append((i, totals[key]))
    result_df = ranking.running_totals(df, ["key"], [F.desc("i")], total="amount")
    assert rows_of(result_df, "i", "total") == sorted(expected)


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize("n", [3, 20_000])
def test_top_n_per_group_is_correct_for_small_and_large_n(spark, keys, n):
    df = spark.range(30).selectExpr("id", "id % 2 AS key")
    ranked = ranking.top_n_per_group(df, keys, ["id"], n)
    ranks = [(i, (i // 2 if keys else i) + 1) for i in range(30)]
    assert rows_of(ranked, "id", "rank") == [row for row in ranks if row[1] <= n]
    assert dict(ranked.dtypes)["rank"] == "int"


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    # Spark skips the map-side limit when it knows the entire input is below the limit.
    df = spark.range(5000).selectExpr("id", "id % 2 AS key")
    plan = executed_plan(
        ranking.top_n_per_group(df, ["key"], ["id"], ranking.MAP_SIDE_LIMIT)
    )
    assert f"row_number(), {ranking.MAP_SIDE_LIMIT}, Partial" in plan


def test_top_n_per_group_rejects_n_below_one(spark):
    with pytest.raises(ValueError, match="n must be at least 1"):
        ranking.top_n_per_group(spark.range(1), [], ["id"], 0)


def test_skew_safe_join_enables_aqe_skew_handling_unlike_plain_join(spark, configure):
    configure(
        {
            "shuffle.partitions": "8",
            "autoBroadcastJoinThreshold": "-1",
            "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "adaptive.advisoryPartitionSizeInBytes": "2k",
        }
    )
    df = spark.range(20_000, numPartitions=4).selectExpr(
        "id", "if(id % 9 = 0, id, 0) AS key"
    )
    counts = df.groupBy("key").count()
    assert "skew=true" in executed_plan(joins.skew_safe_join(df, counts, "key"))
    assert "skew=true" not in executed_plan(df.join(counts, "key"))


def test_salted_join_matches_plain_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 4)
    left = spark.range(30).selectExpr("id AS a", "id % 2 AS key", "15 AS size")
    right = left.withColumnRenamed("a", "b")
    salted = joins.salted_join(left, right, "key", "size", "b")
    assert rows_of(salted, "a", "b") == rows_of(left.join(right, "key"), "a", "b")


def test_join_prefix_returns_requested_length_across_pages(spark):
    lengths = [0, 1, 32, 33, 64, 65, 1024, 1025, 2**31 - 1]
    requests = small_table(spark, [(n,) for n in lengths], "n int")
    ranked = spark.range(1, 1101).toDF("rank")
    joined = joins.join_prefix(requests, ranked, [], F.col("n"))
    assert rows_of(joined) == [
        (n, rank + 1) for n in lengths for rank in range(min(n, 1100))
    ]


def test_intermediate_tables_are_written_to_checkpoint_dir_and_cleaned_up(spark):
    def get_table_dir(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path).parent

    retained_dir = get_table_dir(materialize(spark.range(3)))
    with temporary_steps(spark):
        temp_dirs = [
            get_table_dir(df) for df in materialize_all(spark.range(3), spark.range(4))
        ]
        assert all(path.exists() for path in temp_dirs)
    assert retained_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    temp_dirs.append(get_table_dir(temp_df := materialize(spark.range(3))))
    release(temp_df)
    assert retained_dir.exists() and not any(path.exists() for path in temp_dirs)


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, lambda: "done") == [5, "done"]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
