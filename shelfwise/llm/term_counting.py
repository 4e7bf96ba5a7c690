"""Exact term counting without allocating a string or computing a hash per occurrence.

Terms are bucketed by byte length. Terms of up to 8 bytes are packed into one 64-bit word and those
of up to 16 into two, padded with zero bytes, which no term contains. Those buckets are
radix-sorted. Longer terms go to buckets of doubling width that are sorted as byte strings. Equal
terms then form contiguous runs, and each run's length is the term's count.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelfwise.functions.arrays import find_run_starts
from shelfwise.llm.vectors import (
    numpy_to_binary_column,
    bounds_of,
    chunk_slices,
    concat_ranges,
)
from shelfwise.llm.words import NON_ALPHA_TABLE, TokenizedTexts

# Counts are pre-aggregated over text chunks of this size before the shuffle.
CHUNK_BYTES = 8 << 20
WORD_BYTES = 8
MAX_PACKED_WORDS = 2

_FIRST_BYTES = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(WORD_BYTES + 1)], np.uint64
)


def partial_term_counts(docs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return partial counts `(*group_cols, term, occurrences, documents)`, to be summed by key.

    A term is a run of ASCII letters, which are lowercased, and non-ASCII characters. Each row of
    `docs` is one document. Null and empty texts have no terms, and long texts are not truncated.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by([(name, "ascending") for name in group_cols])
            for chunk in chunk_slices(batch["text"], CHUNK_BYTES):
                yield from _count_chunk(
                    batch[chunk].select(group_cols), batch["text"][chunk]
                )

    schema = StructType([docs.schema[name] for name in group_cols])
    schema.add("term", "string").add("occurrences", "long").add("documents", "long")
    return docs.select(*group_cols, "text").mapInArrow(count_terms, schema)


def _count_chunk(
    group_keys: pa.RecordBatch, texts: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Count terms per group in one chunk of texts.

    Texts must be sorted by group, so that stable sorts keep each run ordered by group and document.
    """
    words = TokenizedTexts(texts, NON_ALPHA_TABLE)
    data = np.frombuffer(words.folded + bytes(WORD_BYTES * MAX_PACKED_WORDS), np.uint8)
    lengths = words.ends - words.starts
    word_to_doc = np.repeat(np.arange(len(texts), dtype=np.int32), words.counts)
    doc_to_group = find_run_starts(group_keys).searchsorted(
        np.arange(len(texts)), "right"
    )

    for width, word_indices in _bucket_by_length(lengths):
        sort_fn = (
            _sort_packed if width <= WORD_BYTES * MAX_PACKED_WORDS else _sort_bytes
        )
        order, is_new_term = sort_fn(
            data, words.starts[word_indices], lengths[word_indices], width
        )
        word_indices = word_indices[order]
        doc_indices = word_to_doc[word_indices]
        is_run_start = is_new_term | _run_start_mask(doc_to_group[doc_indices])
        run_starts = np.flatnonzero(is_run_start)
        term_starts = words.starts[word_indices[run_starts]]
        term_lengths = lengths[word_indices[run_starts]]
        terms = numpy_to_binary_column(
            data[concat_ranges(term_starts, term_lengths)], bounds_of(term_lengths)
        ).view(pa.string())
        doc_counts = np.add.reduceat(
            is_run_start | _run_start_mask(doc_indices), run_starts, dtype=np.int64
        )
        yield (
            group_keys.take(doc_indices[run_starts])
            .append_column("term", terms)
            .append_column(
                "occurrences", pa.array(np.diff(run_starts, append=len(word_indices)))
            )
            .append_column("documents", pa.array(doc_counts))
        )


def _bucket_by_length(lengths: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield `(width, indices)`, bucketing terms by the smallest of 8, 16, 32... bytes that fits."""
    width = WORD_BYTES
    remaining = np.arange(len(lengths))
    while len(remaining):
        fits = lengths[remaining] <= width
        if fits.any():
            yield width, remaining[fits]
        width, remaining = 2 * width, remaining[~fits]


def _sort_packed(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sort indices that group equal short terms, and a mask of where each run starts."""
    sliding_view = np.ndarray(len(data) - WORD_BYTES, "<u8", data, strides=1)
    packed = [
        sliding_view[starts + offset]
        & _FIRST_BYTES[np.minimum(lengths - offset, WORD_BYTES)]
        for offset in range(0, width, WORD_BYTES)
    ]
    order = np.arange(len(starts), dtype=np.int32)
    for word in packed:
        # NumPy's stable sort of 16-bit integers is a counting sort, so this is one radix sort pass.
        for digits in word.view(np.uint16).reshape(-1, 4).T.copy():
            order = order[digits[order].argsort(kind="stable")]
    return order, np.logical_or.reduce(
        [_run_start_mask(word[order]) for word in packed]
    )


def _sort_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort terms of any width as padded byte strings. See `_sort_packed` for the return value."""
    padded = np.zeros(len(starts) * width, np.uint8)
    padded[concat_ranges(np.arange(len(starts)) * width, lengths)] = data[
        concat_ranges(starts, lengths)
    ]
    terms = padded.view(f"S{width}")
    order = terms.argsort(kind="stable")
    return order, _run_start_mask(terms[order])


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])
