"""Stored tables stay consistent across failed and retried writes."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import rows_of, small_table, stop_before_writing


def values(spark, *rows):
    return small_table(spark, list(rows), "key int, value string")


def test_missing_table_reads_empty_with_schema_and_raises_without(store):
    assert rows_of(store.table("t").read("key int")) == []
    with pytest.raises(FileNotFoundError):
        store.table("t").read()


def test_failed_write_preserves_previous_contents(spark, store):
    table = store.table("t")
    table.replace(values(spark, (1, "old")))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(9).select(F.assert_true(F.col("id") < 8, "stopped").cast("int"))
        )
    assert rows_of(table.read()) == [(1, "old")]
    table.replace(table.read().withColumn("value", F.lit("new")))
    assert rows_of(table.read()) == [(1, "new")]


def test_append_is_idempotent_and_ignores_uncommitted_batches(spark, store):
    table = store.table("t")
    table.append(values(spark, (1, "lost")), batch=1)
    next(Path(table.path).glob("*/_SUCCESS")).unlink()
    for value in ("first", "repeat"):
        table.append(values(spark, (1, value)), batch=1)
    table.append(values(spark, (1, "next")), batch=11)
    assert rows_of(table.read()) == [(1, "first"), (1, "next")]


def test_upsert_replaces_rows_by_key_and_retains_superseded_versions(spark, store):
    table = store.table("t")
    table.upsert(values(spark, (1, "a"), (2, "b"), (3, "c")), ["key"])
    table.upsert(values(spark, (1, "x"), (4, "d")), ["key"])
    assert table.superseded() == []
    for _ in range(2):
        table.upsert(values(spark, (1, None), (5, "e")), ["key"])
        assert rows_of(table.read()) == [
            (1, None),
            (2, "b"),
            (3, "c"),
            (4, "d"),
            (5, "e"),
        ]
    assert len(table.superseded()) == 2


def test_read_together_rejects_tables_from_different_writes(spark, store):
    store.replace_together(a=values(spark, (1, "old")), b=values(spark, (2, "old")))
    assert list(map(rows_of, store.read_together("a", "b"))) == [
        [(1, "old")],
        [(2, "old")],
    ]
    with stop_before_writing("b"):
        store.replace_together(a=values(spark, (1, "new")), b=values(spark, (2, "new")))
    with pytest.raises(ValueError, match="different writes"):
        store.read_together("a", "b")


def test_journal_does_not_read_or_rewrite_unrelated_partitions(spark, store):
    journal = store.journal("t", "key")
    df = values(spark, (0, "cold"), (1, "first"))
    assert rows_of(journal.read(df.schema)) == []
    journal.append(df)
    (cold_file,) = Path(journal.path).glob("key=0/*.parquet")
    cold_file.write_text("opening this would fail")
    journal.append(values(spark, (1, "second")))
    assert rows_of(journal.read(df.schema).filter("key = 1"), "value") == [
        ("first",),
        ("second",),
    ]
    assert list(Path(journal.path).glob("key=0/*.parquet")) == [cold_file]


def test_build_once_reruns_only_after_input_change_or_failure(spark, store):
    def run_build(*rows) -> bool:
        return store.build_once(
            "b", [small_table(spark, list(rows), "a int, b int"), 5], list
        )

    assert run_build((1, None), (2, 2)) and not run_build((2, 2), (1, None))
    assert (
        run_build((None, 1), (2, 2))
        and run_build((3, 3), (3, 3))
        and run_build((4, 4), (4, 4))
    )
    with pytest.raises(ZeroDivisionError):
        store.build_once("b", ["other"], lambda: 1 / 0)
    assert run_build((4, 4), (4, 4))
