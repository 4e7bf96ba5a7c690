"""Tokenize documents into one stream of token ids and split it into fixed-length sequences."""

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.documents import let
from shelfwise.llm.storage import step
from shelfwise.llm.tokenizing import load_vocabulary, tokenize
from shelfwise.llm.vectors import numpy_to_binary_column, chunk_slices
from shelfwise.plans.ranking import require_positive

# Each distinct word is tokenized once per text chunk of this size.
CHUNK_BYTES = 8 << 20


def _default_vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@dataclass(frozen=True)
class Encoding:
    """Tokenization settings: a `tokenizers` file, the end-of-text token id, and bytes per id.

    The file is read on the driver and broadcast to the executors.
    """

    path: str = field(default_factory=_default_vocabulary_path)
    end_id: int = 0
    id_bytes: int = 2

    @property
    def dtype(self) -> np.dtype:
        """The unsigned little-endian dtype used to store token ids."""
        return np.dtype(f"<u{self.id_bytes}")


def cut_into_sequences(
    docs: DataFrame,
    encoding: Encoding,
    length: int = 1024,
    order: Sequence[Column] = (),
) -> DataFrame:
    """Concatenate all rows' token ids by `order`, then `doc_id`, and split every `length` tokens.

    Returns one row per document segment: `doc_id`, its `start` within the document's `doc_tokens`
    tokens, its `length`, its `ids` as binary, and its `offset` in sequence `sequence_id`. Sequences
    are numbered from 0, and all but the last are full. The result does not depend on partitioning.

    Every row is included, even duplicates and rows with a null id. A null or empty text produces
    only the end-of-text token, and a long text spans as many sequences as it needs.
    """
    require_positive(length=length)
    doc_start = F.col("position")
    doc_end = F.col("position") + F.col("doc_tokens")

    def build_segment(ids: Column, sequence_id: Column) -> Column:
        global_start = F.greatest(doc_start, sequence_id * length)
        start = global_start - doc_start
        size = F.least(doc_end, (sequence_id + 1) * length) - global_start
        return F.struct(
            start.alias("start"),
            size.alias("length"),
            F.substring(
                ids, start * encoding.id_bytes + 1, size * encoding.id_bytes
            ).alias("ids"),
            sequence_id.alias("sequence_id"),
            (global_start % length).alias("offset"),
        )

    sequence_ids = F.expr(
        f"sequence(position DIV {length}, (position + doc_tokens - 1) DIV {length})"
    )
    segments = let(
        F.col("ids"),
        lambda ids: F.transform(
            sequence_ids, lambda sequence_id: build_segment(ids, sequence_id)
        ),
    )
    return _build_token_stream(docs, encoding, order).select(
        "doc_id", "doc_tokens", F.inline(segments)
    )


def _build_token_stream(
    docs: DataFrame, encoding: Encoding, order: Sequence[Column]
) -> DataFrame:
    """Tokenize documents into `(doc_id, ids, doc_tokens, position)`.

    Texts are range-partitioned in a single shuffle; token ids are never shuffled.
    """
    vocabulary = load_vocabulary(encoding.path)
    if max(vocabulary.highest_id, encoding.end_id) > np.iinfo(encoding.dtype).max:
        raise ValueError(
            f"the ids of {encoding.path} do not fit in {encoding.id_bytes} bytes"
        )
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        token_offset = 0
        for batch in batches:
            for chunk in chunk_slices(batch["text"], CHUNK_BYTES):
                ids, bounds = tokenize(batch["text"][chunk], broadcast_vocabulary.value)
                ids = np.insert(ids.astype(encoding.dtype), bounds[1:], encoding.end_id)
                bounds = bounds + np.arange(len(bounds))
                yield pa.record_batch(
                    {
                        "slice": batch["slice"][chunk],
                        "doc_id": batch["doc_id"][chunk],
                        "ids": numpy_to_binary_column(ids, bounds),
                        "doc_tokens": np.diff(bounds),
                        "position": token_offset + bounds[:-1],
                    }
                )
                token_offset += bounds[-1]

    tokenized = step(
        docs.sort(*order, F.asc_nulls_last("doc_id"), F.xxhash64("text"))
        .select(
            F.spark_partition_id().alias("slice"), F.col("doc_id").cast("long"), "text"
        )
        .mapInArrow(
            encode, "slice int, doc_id long, ids binary, doc_tokens long, position long"
        )
    )
    # One row per sorted partition, so the unpartitioned window below stays small.
    partition_totals = tokenized.groupBy("slice").agg(
        F.sum("doc_tokens").alias("total")
    )
    preceding_tokens = F.sum("total").over(Window.orderBy("slice")) - F.col("total")
    partition_offsets = F.broadcast(
        partition_totals.select("slice", preceding_tokens.alias("before"))
    )
    return tokenized.join(partition_offsets, "slice").withColumn(
        "position", F.col("position") + F.col("before")
    )
