"""Streaming checksums for texts that span multiple rows."""

import hashlib
from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from shelfwise.functions.arrays import find_run_starts
from shelfwise.llm.vectors import column_to_numpy


def aggregate_consecutive_rows(
    df: DataFrame,
    key: str,
    sums: Mapping[str, Column],
    texts: Mapping[str, Column],
    digests: Mapping[str, tuple[Column, str]],
) -> DataFrame:
    """Aggregate each run of consecutive rows with the same `key` in a partition into one row.

    The output columns are, in order: `key`, the totals of `sums`, the concatenated `texts`, and
    `digests`, each the hex SHA-256 of values joined by a separator. Nulls are skipped. Partial
    SHA-256 hashes cannot be merged, so each run streams through a single task, with only one batch
    in memory at a time.
    """
    projected = df.select(
        key,
        *(
            F.coalesce(value.cast("long"), F.lit(0)).alias(name)
            for name, value in sums.items()
        ),
        *(value.alias(name) for name, value in texts.items()),
        *(
            F.concat(F.lit(sep), value).alias(name)
            for name, (value, sep) in digests.items()
        ),
    )
    schema = StructType(
        [StructField(field.name, field.dataType) for field in projected.schema]
    )
    num_sums, num_texts = len(sums), len(texts)
    separator_lengths = [len(sep.encode()) for _, sep in digests.values()]

    def to_record_batch(runs: list[_RunAccumulator]) -> pa.RecordBatch:
        results = [dict(zip(schema.names, run.results())) for run in runs]
        return pa.RecordBatch.from_pylist(results, to_arrow_schema(schema))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        runs: list[_RunAccumulator] = []
        for batch in filter(len, batches):
            starts = find_run_starts(batch.select([0]))
            sum_inputs = np.array(batch.columns[1 : 1 + num_sums], np.int64).reshape(
                num_sums, len(batch)
            )
            totals = np.add.reduceat(sum_inputs, starts, axis=1).T
            strings = [
                column_to_numpy(column) for column in batch.columns[1 + num_sums :]
            ]
            keys = batch[0].take(starts).to_pylist()
            spans = pairwise([*starts, len(batch)])
            for run_key, total, (start, end) in zip(keys, totals, spans):
                if not runs or runs[-1].key != run_key:
                    runs.append(_RunAccumulator(run_key, num_texts, separator_lengths))
                runs[-1].add(
                    total,
                    [
                        data[offsets[start] : offsets[end]].data
                        for data, offsets in strings
                    ],
                )
            yield to_record_batch(runs[:-1])
            del runs[:-1]
        yield to_record_batch(runs)

    return projected.mapInArrow(aggregate_partition, schema)


class _RunAccumulator:
    """Running aggregates for one key. Hashed values have a separator prefix; the first is stripped."""

    def __init__(self, key: object, texts: int, separator_lengths: list[int]):
        self.key = key
        self._totals = 0
        self._unwanted = list(separator_lengths)
        self._texts = [bytearray() for _ in range(texts)]
        self._hashes = [hashlib.sha256() for _ in separator_lengths]

    def add(self, totals: np.ndarray, strings: list[memoryview]) -> None:
        self._totals = self._totals + totals
        for text, chunk in zip(self._texts, strings):
            text.extend(chunk)
        for index, chunk in enumerate(strings[len(self._texts) :]):
            if len(chunk):
                self._hashes[index].update(chunk[self._unwanted[index] :])
                self._unwanted[index] = 0

    def results(self) -> list:
        texts = (text.decode() for text in self._texts)
        return [
            self.key,
            *self._totals.tolist(),
            *texts,
            *(h.hexdigest() for h in self._hashes),
        ]
