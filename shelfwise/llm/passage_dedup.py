"""Substring deduplication: remove near-duplicates of passages in earlier documents.

1. Compute the MinHash values of all passages under several hash functions, using compact windows.
2. Link each window to the first window in the corpus with the same signature. A passage with a
   million copies then produces a million links rather than one per pair.
3. Use an interval join to keep the passages whose windows are linked under enough hash functions.
4. Verify each candidate against its linked source passage using exact Jaccard similarity.
5. A candidate may fail verification, or match only partially, because its signatures first occur
   in other text. Any passage not yet fully removed therefore goes through an exact search over all
   passages with enough shared signatures. No pair that collides under enough hash functions is
   missed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.arrays import mix64
from shelfwise.llm.compact_windows import PassageMatchConfig
from shelfwise.llm.documents import (
    DOC_KEY,
    join_findings,
    wrap_with_doc_key,
    total_span_length,
    unwrap_rows,
)
from shelfwise.llm.passage_search import deduplicate_segments, find_all_matching_spans
from shelfwise.llm.storage import checkpoint_packed, step
from shelfwise.llm.vectors import (
    numpy_to_binary_column,
    bounds_of,
    chunk_slices,
    column_to_numpy,
    concat_ranges,
)
from shelfwise.llm.window_collisions import TAG_SHIFT, TILE, find_candidate_passages
from shelfwise.llm.words import TokenizedTexts, remove_word_spans
from shelfwise.plans.lineage import release

_TAG_EXPR = f"shiftright(digest, {TAG_SHIFT})"


def remove_repeated_passages(
    docs: DataFrame, config: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Remove passages from `text` that match one with a lower `doc_id`, keeping every row.

    Words are split on ASCII whitespace and are case-insensitive for A-Z. Matching passages are
    trimmed to their first and last shared shingle and merged. Merged spans of at least `min_words`
    words are removed. Adds `n_removed_words` and `passages`, an array of `(start, end, source_id)`
    spans in zero-based word offsets, end exclusive.

    Null, empty and short texts are unchanged, and long texts are searched in full. Rows with the
    same id, or both with no id, never match each other. Duplicate rows get the same result.
    """
    rows = wrap_with_doc_key(docs)
    matches = _find_repeated_passages(rows.select(*DOC_KEY, "row.text"), config)
    spans = F.coalesce("spans", F.array())
    return unwrap_rows(
        join_findings(rows, matches, "left"),
        text=remove_word_spans(F.col("row.text"), spans),
        n_removed_words=total_span_length(spans),
        passages=spans,
    )


def _find_repeated_passages(texts: DataFrame, config: PassageMatchConfig) -> DataFrame:
    aligned = find_candidate_passages(texts, config)
    candidates = _split_by_source_tile(aligned.filter("source < id"))
    excerpts = checkpoint_packed(
        _extract_shingle_excerpts(
            texts, candidates, aligned.filter("source IS NULL"), config
        )
    )
    tiles = excerpts.filter("is_tile").selectExpr(
        *DOC_KEY, f"first DIV {TILE} AS tile", "shingles"
    )
    verified = step(_verify_candidates(candidates, tiles, config))

    shared_segments = excerpts.filter("NOT is_tile").selectExpr(
        *DOC_KEY, "first", "full_shingles AS shingles"
    )
    segments = deduplicate_segments(shared_segments, config)
    for df in (aligned, excerpts):
        release(df)
    matches = find_all_matching_spans(segments, verified, config)
    for df in (segments, verified):
        release(df)
    return matches


def _split_by_source_tile(candidates: DataFrame) -> DataFrame:
    """Add `tile` and split candidates so that each source range falls within one `source_tile`."""
    tile_range = (
        F.floor((F.col(bound) + F.col("shift")) / TILE) for bound in ("first", "last")
    )
    tile_start = F.col("source_tile") * TILE - F.col("shift")
    return candidates.withColumn(
        "source_tile", F.explode(F.sequence(*tile_range))
    ).withColumns(
        {
            "tile": F.floor(F.col("first") / TILE),
            "first": F.greatest("first", tile_start),
            "last": F.least("last", tile_start + TILE - 1),
        }
    )


def _extract_shingle_excerpts(
    texts: DataFrame,
    candidates: DataFrame,
    shared_segments: DataFrame,
    config: PassageMatchConfig,
) -> DataFrame:
    """Extract the shingle hashes needed to compare passages.

    Returns `(*DOC_KEY, first, is_tile, shingles, full_shingles)`. A candidate's target and source
    tiles have 32-bit hashes in `shingles`. Shared segments have 64-bit hashes in `full_shingles`.
    """
    unpivot_expr = (
        f"stack(2, id, {_TAG_EXPR}, tile, source, tag, source_tile) AS (id, tag, tile)"
    )
    tiles = candidates.selectExpr(unpivot_expr).distinct()
    ranges = shared_segments.selectExpr(
        "id", f"{_TAG_EXPR} AS tag", "first", "last", "digest AS owner"
    ).union(
        tiles.selectExpr(
            "id", "tag", f"tile * {TILE}", f"(tile + 1) * {TILE} - 1", "NULL"
        )
    )
    parts = F.collect_list(F.struct("first", "last", "owner")).alias("parts")

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunk_slices(batch["text"]):
                yield _hash_excerpts(batch[rows], config)

    tagged = texts.withColumn("tag", F.expr(_TAG_EXPR))
    texts_with_ranges = join_findings(
        tagged, ranges.groupBy("id", "tag").agg(parts), on=["id", "tag"]
    )
    parts_filter = (
        "filter(parts, part -> part.owner IS NULL OR part.owner = digest) AS parts"
    )
    excerpt_schema = (
        "first long, is_tile boolean, shingles binary, full_shingles binary"
    )
    return (
        texts_with_ranges.dropDuplicates([*DOC_KEY, "tag"])
        .selectExpr(*DOC_KEY, "text", parts_filter)
        .mapInArrow(hash_partition, f"id long, digest long, {excerpt_schema}")
    )


def _hash_excerpts(batch: pa.RecordBatch, config: PassageMatchConfig) -> pa.RecordBatch:
    words = TokenizedTexts(batch["text"])
    parts = batch["parts"].flatten()
    text_indices = pc.list_parent_indices(batch["parts"]).to_numpy()
    first, last = (parts.field(name).to_numpy() for name in ("first", "last"))
    counts = last - first + config.width
    positions = concat_ranges(first, counts)
    in_bounds = (positions >= 0) & (
        positions <= (words.counts[text_indices] - config.shingle_words).repeat(counts)
    )
    # Pad out-of-bounds positions with values that match no real shingle.
    hashes = positions.astype(np.uint64)
    positions += words.bounds[text_indices].repeat(counts)
    hashes[in_bounds] = words.windows(config.shingle_words)[positions[in_bounds]]
    hashes = mix64(hashes)

    is_tile = np.asarray(parts.field("owner").is_null())
    packed = (
        numpy_to_binary_column(
            hashes[mask.repeat(counts)].astype(dtype), bounds_of(counts * mask)
        )
        for mask, dtype in ((is_tile, np.uint32), (~is_tile, np.uint64))
    )
    return pa.record_batch(
        [*batch.select(DOC_KEY).take(text_indices).columns, first, is_tile, *packed],
        [*DOC_KEY, "first", "is_tile", "shingles", "full_shingles"],
    )


def _verify_candidates(
    candidates: DataFrame, tiles: DataFrame, config: PassageMatchConfig
) -> DataFrame:
    """Verify candidates against the passages where their signatures first occur.

    Returns the matching spans as `(*DOC_KEY, source, start, end)`.
    """

    def slice_shingles(start: Column) -> Column:
        count = F.col("last") - F.col("first") + config.width
        return F.substring("shingles", 4 * F.pmod(start, F.lit(TILE)) + 1, 4 * count)

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunk_slices(batch["own"], 1 << 19):
                yield _compare_passages(batch[rows], config)

    source_tiles = tiles.selectExpr(
        "id AS source", f"{_TAG_EXPR} AS tag", "tile AS source_tile", "shingles"
    )
    return (
        candidates.join(tiles, [*DOC_KEY, "tile"])
        .withColumn("own", slice_shingles(F.col("first")))
        .drop("shingles")
        .join(source_tiles, ["source", "tag", "source_tile"])
        .withColumn("other", slice_shingles(F.col("first") + F.col("shift")))
        .select(*DOC_KEY, "source", "first", "own", "other")
        .mapInArrow(
            verify_partition, "id long, digest long, source long, start long, end long"
        )
    )


def _compare_passages(
    pairs: pa.RecordBatch, config: PassageMatchConfig
) -> pa.RecordBatch:
    """Compare each passage in `own` with `other`, returning spans as in `_verify_candidates`."""
    (target, bounds), (source, _) = (
        column_to_numpy(pairs[side], np.uint32) for side in ("own", "other")
    )
    row_indices = np.repeat(np.arange(len(pairs)), np.diff(bounds))
    starts = concat_ranges(bounds[:-1], np.diff(bounds) - config.width + 1)
    offsets = pairs["first"].to_numpy() - bounds[:-1]
    source_indices, is_first_missing = _locate_values(
        row_indices << 32 | target, row_indices << 32 | source
    )
    is_shared = source_indices < len(source)
    target_windows, source_windows, index_windows = (
        sliding_window_view(a, config.width) for a in (target, source, source_indices)
    )

    def count_per_window(flags: np.ndarray) -> np.ndarray:
        prefix_sums = bounds_of(flags)
        return prefix_sums[starts + config.width] - prefix_sums[starts]

    # Compute Jaccard similarity only for non-identical passages that could reach the threshold.
    is_match = count_per_window(target != source) == 0
    max_overlap = count_per_window(is_shared)
    is_candidate = ~is_match & (
        max_overlap
        >= config.similarity * (max_overlap + count_per_window(is_first_missing)) - 1e-9
    )
    is_match[is_candidate] = (
        _jaccard(
            target_windows[starts[is_candidate]], source_windows[starts[is_candidate]]
        )
        >= config.similarity
    )

    # To handle inserted or moved words, realign the source window to the first shared shingle.
    is_candidate &= ~is_match
    retry_starts = starts[is_candidate]
    source_starts = np.minimum(
        index_windows[retry_starts].min(axis=1),
        bounds[row_indices[retry_starts] + 1] - config.width,
    )
    is_match[is_candidate] = (
        _jaccard(target_windows[retry_starts], source_windows[source_starts])
        >= config.similarity
    )

    match_starts = starts[is_match]
    shared_indices = np.flatnonzero(is_shared)
    is_run_start = np.diff(match_starts + row_indices[match_starts], prepend=-2) > 1
    run_ends = match_starts[np.roll(is_run_start, -1)] + config.width
    first = shared_indices[shared_indices.searchsorted(match_starts[is_run_start])]
    last = shared_indices[shared_indices.searchsorted(run_ends) - 1]
    rows = row_indices[first]
    key_columns = [*DOC_KEY, "source"]
    span_bounds = [first + offsets[rows], last + offsets[rows] + config.shingle_words]
    columns = [*pairs.select(key_columns).take(rows).columns, *span_bounds]
    return pa.record_batch(columns, [*key_columns, "start", "end"])


def _locate_values(
    target: np.ndarray, source: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index in `source` of each `target` value, or `len(source)` if it is missing.

    Also returns a mask marking the first occurrence of each missing value.
    """
    source_indices = np.arange(len(target))
    is_first_missing = np.zeros(len(target), bool)
    mismatches = np.flatnonzero(target != source)
    order = source.argsort()
    nearest = order.take(source[order].searchsorted(target[mismatches]), mode="clip")
    missing = mismatches[source[nearest] != target[mismatches]]
    source_indices[mismatches], source_indices[missing] = nearest, len(source)
    is_first_missing[missing[np.unique(target[missing], return_index=True)[1]]] = True
    return source_indices, is_first_missing


def _jaccard(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the row-wise Jaccard similarity of `a` and `b`, treating each row as a set."""

    def count_distinct(rows: np.ndarray) -> np.ndarray:
        sorted_rows = np.sort(rows, axis=1)
        return np.count_nonzero(sorted_rows[:, 1:] != sorted_rows[:, :-1], axis=1) + 1

    union_size = count_distinct(np.hstack([a, b]))
    return (count_distinct(a) + count_distinct(b) - union_size) / union_size
