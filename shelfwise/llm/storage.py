"""Checkpointing for corpus-sized DataFrames, and binary file I/O on shared storage."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain, count

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans.lineage import materialize
from shelfwise.sources.files import exists, hadoop_path

MANIFEST_FILENAME = "manifest.json"
PACKED_ROW_GROUP_BYTES = 2 << 20


def step(rows: DataFrame, **options) -> DataFrame:
    """Checkpoint a DataFrame with `materialize`, using zstd compression to reduce disk usage."""
    return materialize(rows, compression="zstd", **options)


def checkpoint_packed(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame whose binary columns hold large packed numeric arrays.

    Parquet buffers 100 rows before checking their size, and Spark reads thousands of rows from a
    row group at once. Small row groups with a size check after every row bound the memory of both.
    """
    options = {
        "parquet.block.size": PACKED_ROW_GROUP_BYTES,
        "parquet.page.size.row.check.min": 1,
        "parquet.page.size.row.check.max": 1,
    }
    for name in (name for name, dtype in rows.dtypes if dtype == "binary"):
        options[f"parquet.enable.dictionary#{name}"] = False
        options[f"parquet.column.statistics.enabled#{name}"] = False
    return step(rows, **options)


def iter_attempt_paths(folder: str) -> Iterator[str]:
    """Yield `folder`, `folder-2`, etc., so a retry can leave earlier partial output untouched."""
    return chain([folder], (f"{folder}-{attempt}" for attempt in count(2)))


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return a folder's fully qualified URI, which Spark and pyarrow resolve identically."""
    file_system, path = hadoop_path(spark, folder)
    return file_system.makeQualified(path).toUri().toASCIIString()


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its URI. Raise `ValueError` if it has a manifest."""
    if exists(spark, f"{folder}/{MANIFEST_FILENAME}"):
        raise ValueError(f"{folder} already holds a finished set of files")
    file_system, path = hadoop_path(spark, folder)
    file_system.mkdirs(path)
    return qualify_path(spark, folder)


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and move it to `uri` on success, so tasks can be rerun."""
    file_system, path = FileSystem.from_uri(uri)
    folder, name = path.rsplit("/", 1)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    file_system.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_file(path)


def write_manifest(uri: str, fields: dict) -> None:
    """Write a folder's manifest, which marks its output as complete."""
    with new_file(f"{uri}/{MANIFEST_FILENAME}") as stream:
        stream.write(json.dumps(fields, indent=2).encode())


def read_manifest(uri: str) -> dict:
    """Read the manifest that `write_manifest` stored in a folder."""
    with open_file(f"{uri}/{MANIFEST_FILENAME}") as stream:
        return json.loads(stream.read())
