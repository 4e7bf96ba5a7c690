"""Benchmark decontamination: find and remove text that occurs in test items.

The items' word windows (n-grams) are broadcast as a hash set. Every document window is looked up
in that set without a shuffle, and each hit is verified word for word.
"""

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.documents import let, total_span_length, unwrap_rows, wrap_rows
from shelfwise.llm.storage import step
from shelfwise.llm.vectors import chunk_slices, concat_ranges
from shelfwise.llm.words import (
    NON_ALPHANUMERIC_TABLE,
    TokenizedTexts,
    remove_word_spans,
)
from shelfwise.plans.lineage import release
from shelfwise.plans.ranking import require_positive

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
FINDINGS_SCHEMA = "struct<n_words:long, spans:array<struct<start:long, end:long>>, items:array<string>>"
MAX_BROADCAST_BYTES = 128 << 20
# Per-window overhead beyond its text and item id: a hash, offsets and its share of the prefilter.
BYTES_PER_WINDOW = 48
PREFILTER_CELLS_PER_WINDOW = 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `hit_spans`, `item_ids` and `contaminated` to every document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each item
    in `benchmark (item_id, text)` yields a window for every `window` consecutive words, or a single
    window if it is shorter. A document word is a hit if it falls within an occurrence of any
    window. `hit_spans` are zero-based `(start, end)` word offsets, end exclusive; `item_ids` are
    distinct and sorted as strings.

    Null and empty texts have no words in either input, and long texts are scanned in full. Items
    with a null id still match but are not listed. Duplicate rows get the same result.

    If the windows exceed `max_broadcast_bytes`, they are partitioned, with one scan per partition.
    """
    spans = F.col("found.spans")
    return unwrap_rows(
        _scan_documents(docs, benchmark, window, max_broadcast_bytes),
        n_words=F.col("found.n_words"),
        n_hit=total_span_length(spans),
        hit_spans=spans,
        item_ids=F.col("found.items"),
        contaminated=F.size(spans) > 0,
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    window: int = 10,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove what `find_contamination` flags: either whole `documents` or only the `spans`."""
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove is documents or spans, not {remove!r}")
    scanned = _scan_documents(docs, benchmark, window, max_broadcast_bytes)
    spans = F.col("found.spans")
    if remove == "documents":
        return unwrap_rows(scanned.filter(F.size(spans) == 0))
    return unwrap_rows(
        scanned,
        text=remove_word_spans(F.col("row.text"), spans, NON_ALPHANUMERIC_TABLE),
    )


def _scan_documents(
    docs: DataFrame, benchmark: DataFrame, window: int, max_bytes: int
) -> DataFrame:
    """Scan for benchmark matches and return `(row, found)`, where `found` has `FINDINGS_SCHEMA`."""
    require_positive(window=window, max_broadcast_bytes=max_bytes)
    windows = step(_extract_benchmark_windows(benchmark, window))
    window_bytes = F.octet_length(F.concat_ws("", "words", "item")) + BYTES_PER_WINDOW
    num_partitions = (windows.agg(F.sum(window_bytes)).first()[0] or 0) // max_bytes + 1

    scanned = wrap_rows(docs, found=F.lit(None).cast(FINDINGS_SCHEMA))
    for partition_id in range(num_partitions):
        partition = windows.filter(
            F.pmod(F.xxhash64("words", "item"), F.lit(num_partitions)) == partition_id
        )
        partition = partition.groupBy("words").agg(
            F.collect_list("item").alias("items")
        )
        hash_set = docs.sparkSession.sparkContext.broadcast(
            _build_hash_set(partition.toArrow())
        )
        previous = scanned
        scanned = scanned.withColumn("found", _scan_text(hash_set))
        if partition_id < num_partitions - 1:
            scanned = step(scanned)
            hash_set.destroy()
            if partition_id:
                release(previous)
    release(windows)
    return scanned


def _extract_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    def build_windows(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - window + 1, F.lit(1)))
        return F.transform(
            starts, lambda start: F.concat_ws(" ", F.slice(words, start, window))
        )

    lowercased = F.translate("text", ascii_uppercase, ascii_lowercase)
    exploded = benchmark.select(
        F.explode(
            let(F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0), build_windows)
        ).alias("words"),
        F.col("item_id").cast("string").alias("item"),
    )
    return exploded.filter("words != ''").distinct()


def _build_hash_set(windows: pa.Table) -> SimpleNamespace:
    """Sort windows by hash and build a top-bits prefilter (`screen`) that rejects most lookups."""
    texts, items = (windows[name].combine_chunks() for name in ("words", "items"))
    hashes, lengths = np.zeros((2, len(texts)), np.uint64)
    for chunk in chunk_slices(texts):
        words = TokenizedTexts(texts[chunk])
        lengths[chunk] = words.counts
        for length, window_hashes in enumerate(
            words.growing_windows(words.counts.max()), 1
        ):
            is_full_length = words.counts == length
            hashes[chunk][is_full_length] = window_hashes[
                words.bounds[:-1][is_full_length]
            ]
    bits = (len(texts) * PREFILTER_CELLS_PER_WINDOW + 1).bit_length()
    prefilter = np.zeros(1 << bits, bool)
    prefilter[hashes >> (64 - bits)] = True
    order = hashes.argsort()
    return SimpleNamespace(
        screen=prefilter,
        bits=bits,
        lengths=set(np.unique(lengths).tolist()),
        hashes=hashes[order],
        texts=texts.take(order).cast(pa.large_binary()),
        items=items.take(order),
    )


def _scan_text(hash_set: Broadcast) -> Column:
    """Scan `row.text` for matches and merge them with the existing findings in `found`."""

    @F.arrow_udf(FINDINGS_SCHEMA)
    def scan(texts: pa.Array, prior_findings: pa.Array) -> pa.Array:
        results = []
        for chunk in chunk_slices(texts):
            words = TokenizedTexts(texts[chunk], NON_ALPHANUMERIC_TABLE)
            prior_rows = [
                prior or {"spans": [], "items": []}
                for prior in prior_findings[chunk].to_pylist()
            ]
            spans = [
                [(span["start"], span["end"]) for span in prior["spans"]]
                for prior in prior_rows
            ]
            entries = [set() for _ in prior_rows]
            for text_idx, start, end, entry_idx in _find_occurrences(
                words, hash_set.value
            ):
                spans[text_idx].append((start, end))
                entries[text_idx].add(entry_idx)
            for count, prior, doc_spans, hits in zip(
                words.counts.tolist(), prior_rows, spans, entries
            ):
                items = set(prior["items"])
                if hits:
                    items.update(
                        pc.unique(
                            hash_set.value.items.take([*hits]).flatten()
                        ).to_pylist()
                    )
                results.append((count, _merge_spans(doc_spans), sorted(items)))
        return pa.array(results, prior_findings.type)

    return scan("row.text", "found")


def _find_occurrences(
    words: TokenizedTexts, hash_set: SimpleNamespace
) -> Iterator[tuple[int, int, int, int]]:
    """Yield `(text index, start, end, hash set index)` for every verified window match."""
    for length, hashes in enumerate(
        words.growing_windows(max(hash_set.lengths, default=1)), 1
    ):
        if length not in hash_set.lengths:
            continue
        starts = np.flatnonzero(
            hash_set.screen[(hashes >> (64 - hash_set.bits)).view(np.int64)]
        )
        lower_bounds = hash_set.hashes.searchsorted(hashes[starts])
        match_counts = (
            hash_set.hashes.searchsorted(hashes[starts], "right") - lower_bounds
        )
        starts = starts.repeat(match_counts)
        entries = concat_ranges(lower_bounds, match_counts)
        for word_idx, text_idx, entry_idx in zip(
            starts, words.text_of(starts).tolist(), entries.tolist()
        ):
            start = int(word_idx - words.bounds[text_idx])
            candidate = b" ".join(
                words.folded[
                    words.starts[word_idx] : words.ends[word_idx + length - 1]
                ].split()
            )
            if (
                start + length <= words.counts[text_idx]
                and candidate == hash_set.texts[entry_idx].as_py()
            ):
                yield text_idx, start, start + length, entry_idx


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged
