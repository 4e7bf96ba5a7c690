"""Helpers for building small tables and comparing results."""

import os
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans.lineage import get_checkpoint_dir, small_table
from shelfwise.session import build_session
from shelfwise.sources.store import AppendOnlyTable, StoredTable


def build_test_session(checkpoint_dir: Path) -> SparkSession:
    """Build a local session tuned for tiny inputs, where codegen costs more than execution."""
    settings = {
        "spark.checkpoint.dir": str(checkpoint_dir),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.codegen.wholeStage": "false",
    }
    spark = build_session("local[*]", settings)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def sample_data_dir(scale: str) -> Path:
    """Return the directory of sample input tables for the given scale factor."""
    return Path(os.environ["TEST_DATA_DIR"]) / scale


def run_sql(data_dir: Path, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in data_dir.glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(query))


def pairs_table(spark: SparkSession, pairs) -> DataFrame:
    """Distinct `(user_id, article_id)` tuples as a table."""
    return small_table(spark, sorted(set(pairs)), "user_id bigint, article_id string")


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order. Float tolerance is 1e-9."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    exact_cols = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    order = [
        (name, "ascending")
        for name in exact_cols
        if not pa.types.is_list(actual[name].type)
    ]
    actual, expected = actual.sort_by(order), expected.sort_by(order)
    assert (
        actual.select(exact_cols).to_pylist() == expected.select(exact_cols).to_pylist()
    )
    for name in set(actual.column_names) - set(exact_cols):
        np.testing.assert_allclose(
            actual[name].to_numpy(), expected[name].to_numpy(), 0, 1e-9
        )


def log_table(spark: SparkSession, pairs) -> DataFrame:
    """A log with one view of each `(user_id, article_id)`, a minute apart."""
    rows = [(seq, *pair) for seq, pair in enumerate(pairs)]
    return small_table(
        spark, rows, "seq bigint, user_id bigint, article_id string"
    ).selectExpr(
        "seq",
        "user_id",
        "CAST(NULL AS string) AS email",
        "article_id",
        "article_id AS title",
        "timestamp_seconds(60 * seq) AS viewed_at",
    )


def step_tables(spark: SparkSession) -> set[str]:
    """Return the names of the intermediate tables in a local session's checkpoint directory."""
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    return {path.name for path in checkpoint_dir.glob("shelfwise-step-*")}


def shuffle_files(spark: SparkSession) -> set[str]:
    """Return the names of a local session's shuffle data files."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )
    names = (
        name for root in local_dirs for _, _, files in os.walk(root) for name in files
    )
    return {
        name for name in names if name.startswith("shuffle_") and name.endswith(".data")
    }


def shuffled_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the shuffle bytes written by `action`. Shuffle file cleanup must be disabled."""
    existing_files = shuffle_files(spark)
    action()
    new_files = shuffle_files(spark) - existing_files
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )
    files = (
        file for root in local_dirs for file in Path(root).glob("*/shuffle_*.data")
    )
    return sum(file.stat().st_size for file in files if file.name in new_files)


def eventually(condition: Callable[[], bool], timeout_seconds: float = 10) -> bool:
    """Poll `condition` while Spark works asynchronously and return whether it is met in time."""
    deadline = time.monotonic() + timeout_seconds
    while not condition() and time.monotonic() < deadline:
        time.sleep(0.05)
    return condition()


@contextmanager
def stop_before_writing(name: str) -> Iterator[None]:
    """Inject a failure before the first write to table `name` and assert that the block raises."""

    def inject_failure(write: Callable) -> Callable:
        def write_or_fail(table: StoredTable | AppendOnlyTable, *args):
            if table.path.endswith(f"/{name}"):
                raise RuntimeError("stopped for the test")
            return write(table, *args)

        return write_or_fail

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoredTable, "_write", inject_failure(StoredTable._write))
        patch.setattr(AppendOnlyTable, "append", inject_failure(AppendOnlyTable.append))
        with pytest.raises(Exception, match="stopped for the test"):
            yield
