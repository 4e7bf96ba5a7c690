"""Change detection for the inputs of a stored result."""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fingerprint(*inputs: object) -> str:
    """Hash settings and DataFrame contents, ignoring row order, file layout and paths."""
    parts = [
        _compute_checksums(part) if isinstance(part, DataFrame) else part
        for part in inputs
    ]
    return hashlib.sha256(repr(parts).encode()).hexdigest()


def _compute_checksums(df: DataFrame) -> tuple:
    names = sorted(df.columns)
    columns = [F.col("`" + name.replace("`", "``") + "`") for name in names]
    # xxhash64 skips nulls, so null flags are needed to detect a value moving between columns.
    hash_inputs = [part for column in columns for part in (column.isNull(), column)]
    checksums = (
        F.sum(F.xxhash64(F.lit(seed), *hash_inputs).cast("decimal(20, 0)"))
        for seed in (0, 1)
    )
    return names, *df.agg(F.count("*"), *checksums).first()
