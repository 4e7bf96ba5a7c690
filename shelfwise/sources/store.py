"""Result tables with atomic writes.

A table is a folder of numbered Parquet writes. A write is committed once Spark creates its
`_SUCCESS` marker, so an interrupted job leaves the previous contents visible. Nothing is
overwritten or deleted, which also makes it safe to write a table from a plan that reads it.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfwise.plans.joins import without_keys_of
from shelfwise.plans.lineage import freeing_shuffles, new_temp_path, small_table
from shelfwise.sources.files import child_names, exists
from shelfwise.sources.fingerprints import fingerprint

_UNFINISHED = "unfinished"


@dataclass(frozen=True)
class StoredTable:
    """A single-writer table that supports replace and append."""

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._current_writes())

    def read(self, schema: str | StructType | None = None) -> DataFrame:
        """Read the current rows. Given a `schema`, a table that was never written reads as empty."""
        if folders := [f"{self.path}/{name}" for name in self._current_writes()]:
            return self.spark.read.parquet(*folders)
        if schema is None:
            raise FileNotFoundError(f"no finished write under {self.path}")
        return self.spark.createDataFrame([], schema)

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with `df` and read back the new snapshot."""
        folder = self._write(df, "whole")
        return self.spark.read.schema(df.schema).parquet(folder)

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append rows, skipping the write if this `batch` id is already committed."""
        if not self._holds(batch):
            self._write(df, "change" if batch is None else f"batch{batch}")

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert `df` on `keys`, writing the merged rows as a new snapshot."""
        return self.replace(
            without_keys_of(self.read(df.schema), df, keys).unionByName(df)
        )

    def superseded(self) -> list[str]:
        """Return the folders that a retention job may delete.

        The last committed write before the current ones is retained, for active readers and for a
        stream that has to recognise its last batch.
        """
        current = self._current_writes()
        older = [name for name in self._writes() if current and name < current[0]]
        retained = next(filter(self._finished, reversed(older)), None)
        return [f"{self.path}/{name}" for name in older if name != retained]

    def _writes(self) -> list[str]:
        return [
            name for name in child_names(self.spark, self.path) if name[:10].isdigit()
        ]

    def _finished(self, name: str) -> bool:
        return exists(self.spark, f"{self.path}/{name}/_SUCCESS")

    def _holds(self, batch: int | None) -> bool:
        return any(
            f"-batch{batch}-" in name and self._finished(name)
            for name in self._writes()
        )

    def _current_writes(self) -> list[str]:
        """Return the latest full snapshot and all later appends, oldest first."""
        current = []
        for name in filter(self._finished, reversed(self._writes())):
            current.append(name)
            if "-whole-" in name:
                break
        return current[::-1]

    def _next_folder(self, write_type: str) -> str:
        version = max((int(name[:10]) + 1 for name in self._writes()), default=0)
        return f"{self.path}/{version:010d}-{write_type}-{uuid.uuid4().hex[:8]}"

    def _write(self, df: DataFrame, write_type: str) -> str:
        folder = self._next_folder(write_type)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        with freeing_shuffles(df.sparkSession):
            writer.parquet(folder)
        return folder


@dataclass(frozen=True)
class AppendOnlyTable:
    """A plain append-only Parquet table. Spark handles partitioning, commits and pruning.

    Retrying an interrupted write can duplicate its rows, so readers must tolerate duplicates.
    """

    spark: SparkSession
    path: str
    partition_by: tuple[str, ...] = ()

    def append(self, df: DataFrame) -> None:
        """Append rows, rebalancing them to avoid small files."""
        rebalanced = df.hint("rebalance", *self.partition_by)
        rebalanced.write.parquet(
            self.path, mode="append", partitionBy=self.partition_by
        )

    def read(self, schema: str | StructType) -> DataFrame:
        """Read all rows. The stored data must match `schema`."""
        if not exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path)


class Store:
    """A folder of stored tables. Defaults to a new folder in the checkpoint directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_temp_path(spark, "output")

    def path(self, name: str) -> str:
        """Return the path of `name` inside the store."""
        return f"{self.folder}/{name}"

    def table(self, name: str) -> StoredTable:
        """Return the table called `name`, which may not exist yet."""
        return StoredTable(self.spark, self.path(name))

    def journal(self, name: str, *partition_by: str) -> AppendOnlyTable:
        """Return the append-only table called `name`, which may not exist yet."""
        return AppendOnlyTable(self.spark, self.path(name), partition_by)

    def build_once(
        self, name: str, inputs: Sequence[object], build: Callable[[], object]
    ) -> bool:
        """Call `build` unless the last build of `name` completed with the same `inputs`.

        Inputs are DataFrames and settings. Returns whether `build` was called.
        """
        state = self.table(f"built/{name}")
        input_hash = fingerprint(*inputs)
        if state.exists():
            if state.read().first().inputs == input_hash:
                return False
            state.replace(small_table(self.spark, [(_UNFINISHED,)], "inputs string"))
        build()
        state.replace(small_table(self.spark, [(input_hash,)], "inputs string"))
        return True

    def is_built(self, name: str) -> bool:
        """Return whether the last `build_once` for `name` completed."""
        state = self.table(f"built/{name}")
        return state.exists() and state.read().first().inputs != _UNFINISHED

    def replace_together(self, **tables: DataFrame) -> None:
        """Replace related tables, such as the parts of a model, tagging them with one write id."""
        metadata = {"written_with": uuid.uuid4().hex}
        for name, df in tables.items():
            self.table(name).replace(df.withMetadata(df.columns[0], metadata))

    def read_together(self, *names: str) -> list[DataFrame]:
        """Read tables written by `replace_together`, raising `ValueError` after a partial write."""
        tables = [self.table(name).read() for name in names]
        if len({table.schema[0].metadata.get("written_with") for table in tables}) > 1:
            raise ValueError(
                f"the tables {names} in {self.folder} are from different writes"
            )
        return tables
