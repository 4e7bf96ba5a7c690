"""Binary shards of token ids, stored in the shuffled order in which training reads them.

A keyed permutation assigns every sequence a slot, without a sort or a table of random numbers. Slot
`s` is stored in shard `s // per_shard` at byte offset `s % per_shard * stride`, so a trainer reads
each file sequentially and needs only a slot number to resume after an interruption.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.arrays import mix64
from shelfwise.llm.storage import (
    iter_attempt_paths,
    new_file,
    open_file,
    read_manifest,
    create_output_folder,
    step,
    write_manifest,
)
from shelfwise.llm.vectors import numpy_to_binary_column, column_to_numpy
from shelfwise.plans.joins import shuffle_partitions
from shelfwise.plans.lineage import release
from shelfwise.plans.ranking import require_positive
from shelfwise.sources.files import exists

FEISTEL_ROUNDS = 8
READ_BYTES = 8 << 20


def permute(
    indices: np.ndarray, size: int, key: str, inverse: bool = False
) -> np.ndarray:
    """Map `indices` through a keyed permutation of `range(size)`.

    A Feistel network permutes the range up to the next power of four. Out-of-range results are
    permuted again until they fall below `size` (cycle walking; Black and Rogaway, 2002), which
    takes fewer than four passes on average.
    """
    half_bits = max(((size - 1).bit_length() + 1) // 2, 1)
    mask = np.uint64((1 << half_bits) - 1)
    round_keys = np.frombuffer(
        hashlib.shake_256(key.encode()).digest(8 * FEISTEL_ROUNDS), "<u8"
    )
    results = np.array(indices, np.uint64)
    if (results >= size).any():
        raise ValueError(f"only numbers from 0 to {size - 1} have a place")
    pending = np.arange(len(results))
    while len(pending):
        left = results[pending] >> half_bits
        right = results[pending] & mask
        for round_key in round_keys[::-1] if inverse else round_keys:
            left, right = right, left ^ mix64(right ^ round_key) & mask
        results[pending] = right << half_bits | left
        pending = pending[results[pending] >= size]
    return results.view(np.int64)


@dataclass(frozen=True)
class TrainingShards:
    """A folder of shards and the metadata needed to read it, as stored in its manifest."""

    uri: str
    key: str
    tokens: int
    length: int
    id_bytes: int
    per_shard: int
    index: str = "index"

    @classmethod
    def open(cls, uri: str) -> "TrainingShards":
        """Open the completed shards at a URI or absolute local path. Does not require Spark."""
        return cls(**read_manifest(uri) | {"uri": uri})

    @property
    def sequences(self) -> int:
        """The number of sequences, which equals the number of slots."""
        return -(-self.tokens // self.length)

    @property
    def shards(self) -> int:
        """The number of shard files."""
        return -(-self.sequences // self.per_shard)

    @property
    def stride(self) -> int:
        """The number of bytes per slot."""
        return self.length * self.id_bytes

    def file(self, shard: int) -> str:
        """Return the URI of a shard."""
        return f"{self.uri}/shard-{shard:07d}.bin"

    def blocks(
        self, start: int = 0, stop: int | None = None
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the slots in `[start, stop)` in order, as (first slot, token id matrix) blocks."""
        stop = self.sequences if stop is None else min(stop, self.sequences)
        while start < stop:
            shard, row_offset = divmod(start, self.per_shard)
            num_rows = min(
                stop - start, self.per_shard - row_offset, READ_BYTES // self.stride + 1
            )
            with open_file(self.file(shard)) as stream:
                data = stream.read_at(num_rows * self.stride, row_offset * self.stride)
            yield start, np.frombuffer(data, f"<u{self.id_bytes}").reshape(
                num_rows, self.length
            )
            start += num_rows

    def read(self, spark: SparkSession, start: int = 0) -> DataFrame:
        """Read `(slot, sequence_id, ids, n_tokens, shard, byte_offset)` from slot `start` on."""

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in (
                shard for batch in batches for shard in batch["id"].to_pylist()
            ):
                shard_start = shard * self.per_shard
                for first_slot, ids in self.blocks(
                    max(start, shard_start), shard_start + self.per_shard
                ):
                    slots = first_slot + np.arange(len(ids))
                    sequence_ids = permute(
                        slots, self.sequences, self.key, inverse=True
                    )
                    packed_ids = numpy_to_binary_column(
                        ids.ravel(), np.arange(len(ids) + 1) * self.length
                    )
                    yield pa.record_batch(
                        {"slot": slots, "sequence_id": sequence_ids, "ids": packed_ids}
                    )

        shard_ids = spark.range(min(start // self.per_shard, self.shards), self.shards)
        return shard_ids.mapInArrow(
            read_shards, "slot long, sequence_id long, ids binary"
        ).selectExpr(
            "*",
            f"least({self.length}, {self.tokens} - sequence_id * {self.length}) AS n_tokens",
            f"slot DIV {self.per_shard} AS shard",
            f"slot % {self.per_shard} * {self.stride} AS byte_offset",
        )


def write_training_shards(
    segments: DataFrame,
    folder: str,
    key: str,
    length: int = 1024,
    id_bytes: int = 2,
    per_shard: int = 16384,
    waves: int = 4,
) -> TrainingShards:
    """Write segments from `cut_into_sequences` or `pack_along_curve` as shards permuted by `key`.

    `length` and `id_bytes` must match the segments. The last sequence is zero-padded. A Parquet
    table `index` with each segment's `slot` is also written to the folder, and the manifest is
    written last. Empty input produces a manifest with no shards; a completed folder raises
    `ValueError`. An interrupted call can be retried, and the manifest points to the valid index.

    Slots are written in `waves` consecutive ranges. Each wave scans all segments but shuffles only
    its own, which limits executor disk usage to that fraction of the corpus.
    """
    require_positive(length=length, per_shard=per_shard, waves=waves)
    segment_end = F.col("sequence_id") * length + F.col("offset") + F.col("length")
    total_tokens, max_end = segments.agg(F.sum("length"), F.max(segment_end)).first()
    if total_tokens != max_end:
        raise ValueError(f"the pieces do not fill sequences of {length} ids")
    spark = segments.sparkSession
    uri = create_output_folder(spark, folder)
    unused_index_names = (
        name
        for name in iter_attempt_paths("index")
        if not exists(spark, f"{folder}/{name}")
    )
    layout = TrainingShards(
        uri,
        key,
        total_tokens or 0,
        length,
        id_bytes,
        per_shard,
        next(unused_index_names),
    )

    @F.arrow_udf("long")
    def assign_slots(sequence_ids: pa.Array) -> pa.Array:
        return pa.array(permute(sequence_ids.to_numpy(), layout.sequences, key))

    with_slots = segments.withColumn("slot", assign_slots("sequence_id"))
    padding = F.lit(bytes((layout.sequences * length - layout.tokens) * id_bytes))
    padded = with_slots.select(
        "slot",
        "offset",
        F.expr(f"CAST(slot DIV {per_shard} AS int) AS shard"),
        F.when(segment_end == layout.tokens, F.concat("ids", padding))
        .otherwise(F.col("ids"))
        .alias("ids"),
    )
    for start, stop in pairwise(
        sorted({layout.shards * wave // waves for wave in range(waves + 1)})
    ):
        _write_range(
            padded.filter(F.col("shard").between(start, stop - 1)), stop - start, layout
        )
    with_slots.drop("ids").write.parquet(f"{folder}/{layout.index}")
    write_manifest(uri, asdict(layout))
    return layout


def _write_range(segments: DataFrame, num_shards: int, layout: TrainingShards) -> None:
    def split_by_shard(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            data, bounds = column_to_numpy(batch["ids"])
            shard_ids, shard_starts = np.unique(
                batch["shard"].to_numpy(), return_index=True
            )
            yield from zip(shard_ids.tolist(), np.split(data, bounds[shard_starts[1:]]))

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, chunks in groupby(split_by_shard(batches), itemgetter(0)):
            num_slots = min(
                layout.per_shard, layout.sequences - shard * layout.per_shard
            )
            with new_file(layout.file(shard)) as stream:
                if (
                    sum(stream.write(data) for _, data in chunks)
                    != num_slots * layout.stride
                ):
                    raise ValueError(
                        f"shard {shard} is not {num_slots} slots of {layout.stride} bytes"
                    )
            yield pa.record_batch({"shard": [shard]})

    partitioned = segments.repartitionById(
        min(num_shards, shuffle_partitions(segments)), "shard"
    )
    sorted_segments = partitioned.sortWithinPartitions("slot", "offset").select(
        "shard", "ids"
    )
    release(step(sorted_segments.mapInArrow(write_shards, "shard long")))
