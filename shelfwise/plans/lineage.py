"""Materialize intermediate tables in the cluster's checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs and gives the
planner accurate size statistics, so Spark broadcasts it only when it is really small.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial, wraps
from threading import Lock
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwise.plans.concurrency import run_concurrently
from shelfwise.sources.files import hadoop_path

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_session_ref_counts: WeakKeyDictionary[SparkSession, int] = WeakKeyDictionary()
_ref_count_lock = Lock()
_step_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_written_steps: ContextVar[list[str] | None] = ContextVar("written_steps", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwise-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path inside the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/shelfwise-{label}-{uuid.uuid4().hex}"


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query in the block as soon as that query ends.

    They would otherwise accumulate until the next full garbage collection. The setting is
    session-wide, so if it is off, it is enabled until the last active block exits.
    """
    with _ref_count_lock:
        needs_override = (
            _session_ref_counts.get(spark)
            or spark.conf.get(SHUFFLE_CLEANUP_KEY).lower() != "true"
        )
        if needs_override:
            spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
            _session_ref_counts[spark] = _session_ref_counts.get(spark, 0) + 1
    try:
        yield
    finally:
        if needs_override:
            with _ref_count_lock:
                _session_ref_counts[spark] -= 1
                if not _session_ref_counts[spark]:
                    spark.conf.set(SHUFFLE_CLEANUP_KEY, "false")


def materialize(
    rows: DataFrame,
    spark: SparkSession | None = None,
    schema: StructType | None = None,
    **options,
) -> DataFrame:
    """Write `rows` to a temporary table that lasts until the application ends, and read it back.

    `options` are passed to the Parquet writer. The read uses `spark` and `schema`, which default to
    those of `rows`. Shuffle files from the write are deleted immediately.
    """
    spark = spark or rows.sparkSession
    folder = new_temp_path(spark, "step")
    with freeing_shuffles(rows.sparkSession):
        rows.write.options(**options).parquet(folder)
    file_system, path = hadoop_path(spark, folder)
    file_system.deleteOnExit(path)
    if (temp_folders := _written_steps.get()) is not None:
        temp_folders.append(folder)
    table = spark.read.schema(schema or rows.schema).parquet(folder)
    _step_folders[table] = folder
    return table


def ensure_materialized(rows: DataFrame) -> DataFrame:
    """Materialize `rows` unless it was itself returned by `materialize`."""
    return rows if rows in _step_folders else materialize(rows)


def release(table: DataFrame) -> None:
    """Delete a table returned by `materialize`. It must not be read afterwards."""
    _remove_step(table.sparkSession, _step_folders.pop(table))


def materialize_all(*tables: DataFrame) -> list[DataFrame]:
    """Materialize independent tables concurrently."""
    return run_concurrently(
        tables[0].sparkSession, *(partial(materialize, df) for df in tables)
    )


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables materialized inside the block when it exits.

    Yields a variant of `materialize` for results that must outlive the block.
    """
    temp_folders: list[str] = []
    outer_context = copy_context()
    token = _written_steps.set(temp_folders)
    try:
        yield lambda rows: outer_context.copy().run(materialize, rows)
    finally:
        _written_steps.reset(token)
        for folder in temp_folders:
            _remove_step(spark, folder)


def frees_steps(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a job in `temporary_steps`. It must return a stored table or a `small_table`."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **options) -> DataFrame:
        with temporary_steps(spark):
            return job(spark, *args, **options)

    return wrapper


def small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame, e.g. of model parameters, whose size is known to the planner."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _remove_step(spark: SparkSession, folder: str) -> None:
    file_system, path = hadoop_path(spark, folder)
    file_system.cancelDeleteOnExit(path)
    file_system.delete(path, True)
