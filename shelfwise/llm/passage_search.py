"""Exact search for matching passages among text segments that share min-hashes.

Each passage looks up a few of its shingles (*probes*), chosen so that any match that would cover an
additional word contains at least one of them. Segments containing a probe are compared in samples
of increasing size until the passage is fully covered or no candidates remain, which avoids an
all-pairs comparison in large near-duplicate clusters. Shingles are deduplicated within a segment
for both indexing and probing.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.arrays import GOLDEN_GAMMA
from shelfwise.llm.compact_windows import PassageMatchConfig
from shelfwise.llm.documents import DOC_KEY, join_findings, merge_document_spans
from shelfwise.llm.shingle_index import ShinglePositions, ShingleIndex
from shelfwise.llm.storage import checkpoint_packed, step
from shelfwise.llm.vectors import (
    bounds_of,
    chunk_slices,
    column_to_numpy,
    concat_ranges,
    runs,
)
from shelfwise.plans.joins import skew_safe_join, repartition_fixed
from shelfwise.plans.lineage import release

# Approximate number of candidates per probe in the first pass, and the growth factor per pass.
PORTION = 32
STRETCHES_PER_BLOCK = 4096
_ROUNDING = 1e-9


def deduplicate_segments(segments: DataFrame, rule: PassageMatchConfig) -> DataFrame:
    """Assign segment ids and checkpoint. Duplicates keep shingles only for the lowest id, `source`.

    A segment is a row `(*DOC_KEY, first, shingles)` of packed 64-bit shingles starting at `first`.
    """
    segments = segments.withColumn("content", F.xxhash64("shingles"))
    canonical_ids = segments.groupBy("content").agg(F.min("id").alias("source"))
    numbered = skew_safe_join(
        segments, canonical_ids.hint("merge"), "content"
    ).selectExpr(
        "monotonically_increasing_id() AS stretch",
        *DOC_KEY,
        "source",
        "first",
        f"first + length(shingles) DIV 8 + {rule.shingle_words - 1} AS end",
        "if(source = id, shingles, NULL) AS shingles",
    )
    return checkpoint_packed(
        numbered.withColumn("block", F.expr(f"stretch DIV {STRETCHES_PER_BLOCK}"))
    )


def find_all_matching_spans(
    segments: DataFrame, matches: DataFrame, rule: PassageMatchConfig
) -> DataFrame:
    """Find all matches in the output of `deduplicate_segments` and merge with known `matches`."""
    duplicates = segments.filter("source < id").selectExpr(
        *DOC_KEY, "source", "first AS start", "end"
    )
    known_spans = step(merge_document_spans(matches.unionByName(duplicates)))
    matches = known_spans.select(*DOC_KEY, F.inline("spans")).withColumnRenamed(
        "source_id", "source"
    )
    distinct = segments.filter("source = id")
    index = ShingleIndex(distinct, rule.width)
    queries = checkpoint_packed(
        index.annotated(
            _filter_remaining_segments(distinct, known_spans),
            lambda rows: _find_query_rows(rows, rule),
        )
    )
    to_release = [known_spans, index.totals]
    sample_size = PORTION
    while True:
        probes = step(_probes(queries, rule))
        candidates = _find_candidate_pairs(probes, index.offers(probes, sample_size))
        new_matches = step(_verify_candidate_pairs(candidates, queries, distinct, rule))
        matches = matches.unionByName(new_matches)
        to_release += [queries, probes, new_matches]
        pending = probes.filter(F.col("holders") > sample_size).select("stretch")
        if pending.isEmpty():
            break
        queries = join_findings(
            queries.drop("spans"), pending, "left_semi", ["stretch"]
        )
        queries = checkpoint_packed(
            _filter_remaining_segments(queries, merge_document_spans(matches))
        )
        sample_size *= PORTION

    spans = step(merge_document_spans(matches, rule.min_words))
    for df in to_release:
        release(df)
    return spans


def _filter_remaining_segments(segments: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the segments that are not fully covered, with the `spans` that overlap them."""
    fully_covered = F.expr("exists(spans, s -> s.start <= first AND s.end >= end)")
    return (
        join_findings(segments, spans, "left")
        .filter(~F.coalesce(fully_covered, F.lit(False)))
        .withColumn(
            "spans", F.expr("filter(spans, s -> s.start < end AND s.end > first)")
        )
    )


def _find_query_rows(segments: pa.RecordBatch, rule: PassageMatchConfig) -> np.ndarray:
    """Return the indices of rows with at least one unresolved passage."""
    positions = ShinglePositions(segments, rule.width)
    return np.unique(
        positions.row[_find_unresolved_passages(segments, positions, rule)[0]]
    )


def _find_unresolved_passages(
    segments: pa.RecordBatch, positions: ShinglePositions, rule: PassageMatchConfig
) -> np.ndarray:
    """Return rows of start, first and last uncovered word for passages a match could cover further.

    Such a passage needs enough shingles that also occur under a lower id, including one that starts
    at or before an uncovered word and one that ends at or after it.
    """
    # A segment has this many more words than shingles, so word and shingle indices are offset.
    extra_words = rule.shingle_words - 1
    uncovered = _find_uncovered_words(
        segments, positions.bounds + extra_words * np.arange(len(positions.bounds))
    )
    starts = concat_ranges(
        positions.bounds[:-1], np.diff(positions.bounds) - rule.width + 1
    )
    word_offset = extra_words * positions.row[starts]
    low, high = (
        uncovered.searchsorted(starts + word_offset + n_words)
        for n_words in (0, rule.min_words)
    )
    starts, word_offset, low, high = (
        column[low < high] for column in (starts, word_offset, low, high)
    )
    first = uncovered[low] - word_offset
    last = uncovered[high - 1] - word_offset
    ends = starts + rule.width

    is_shared = column_to_numpy(segments["holders"], np.int64)[0] > 0
    shared_cumsum = bounds_of(is_shared)
    unshared_cumsum = bounds_of(positions.fresh & ~is_shared)
    max_shared = shared_cumsum[ends] - shared_cumsum[starts]
    min_unshared = unshared_cumsum[ends] - unshared_cumsum[starts]
    is_candidate = (
        max_shared >= rule.similarity * (max_shared + min_unshared) - _ROUNDING
    )
    is_candidate &= shared_cumsum[np.minimum(last + 1, ends)] > shared_cumsum[starts]
    is_candidate &= (
        shared_cumsum[np.maximum(first - extra_words, starts)] < shared_cumsum[ends]
    )
    return np.stack([starts, first, last])[:, is_candidate]


def _find_uncovered_words(segments: pa.RecordBatch, bounds: np.ndarray) -> np.ndarray:
    """Return the indices of words outside all `spans`. `bounds` has each segment's word offset."""
    spans = segments["spans"].flatten()
    row = pc.list_parent_indices(segments["spans"]).to_numpy()
    shift = bounds[row] - segments["first"].to_numpy()[row]
    endpoints = (spans.field(name).to_numpy() + shift for name in ("start", "end"))
    start_counts, end_counts = (
        np.bincount(idx.clip(bounds[row], bounds[row + 1]), minlength=bounds[-1] + 1)
        for idx in endpoints
    )
    return np.flatnonzero((start_counts - end_counts)[:-1].cumsum() == 0)


def _probes(queries: DataFrame, rule: PassageMatchConfig) -> DataFrame:
    """Return the pending lookups as `(stretch, id, shingle, holders, max_variety, low, high)`.

    The passages that need the shingle start at positions `low` to `high` within their segment.
    """

    def select_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["shingles"], 1 << 15):
                yield _select_cheapest_probes(batch[chunk], rule)

    schema = "stretch long, id long, shingle long, holders long, max_variety long"
    return queries.mapInArrow(select_probes, f"{schema}, low long, high long")


def _select_cheapest_probes(
    segments: pa.RecordBatch, rule: PassageMatchConfig
) -> pa.RecordBatch:
    """Compute `_probes` for one batch, using the lowest-cost probe set for each passage.

    A match that covers an additional word shares one of the passage's rarest shingles, one starting
    at or before the word, and one ending at or after it. Probing any of the three sets is enough.
    """
    positions = ShinglePositions(segments, rule.width)
    frequencies, _ = column_to_numpy(segments["holders"], np.int64)
    min_cardinality, _ = column_to_numpy(segments["least_variety"], np.int16)
    starts, first_uncovered, last_uncovered = _find_unresolved_passages(
        segments, positions, rule
    )[:, :, None]
    idx = starts + np.arange(rule.width)
    is_first_occurrence = positions.previous[idx] < starts
    cost = frequencies[idx]

    # Prefix filter: a candidate without the rarer shingles shares only the rest, bounding its size.
    rarity_rank = (
        np.where(is_first_occurrence, cost, np.inf)
        .argsort(axis=1, stable=True)
        .argsort(axis=1)
    )
    max_shared = is_first_occurrence.sum(axis=1, keepdims=True) - rarity_rank
    max_cardinality = np.floor(
        max_shared / rule.similarity - rarity_rank + _ROUNDING
    ).astype(np.int64)
    in_prefix = is_first_occurrence & (
        max_cardinality >= np.maximum(max_shared, min_cardinality[idx])
    )
    probe_sets = np.stack(
        [in_prefix, idx <= last_uncovered, idx + rule.shingle_words > first_uncovered]
    )
    cheapest_set = (probe_sets * cost).sum(axis=2).argmin(axis=0)
    max_cardinality[cheapest_set > 0] = rule.width
    selected = np.nonzero(probe_sets[cheapest_set, np.arange(len(starts))] & (cost > 0))

    order = np.lexsort([positions.shingle[idx[selected]], positions.row[idx[selected]]])
    idx = idx[selected][order]
    max_cardinality = max_cardinality[selected][order]
    starts = starts[selected[0][order], 0]
    group_starts, group_sizes = runs(positions.row[idx], positions.shingle[idx])
    idx, row = idx[group_starts], positions.row[idx[group_starts]]
    return pa.record_batch(
        {
            "stretch": segments["stretch"].take(row),
            "id": positions.id[idx],
            "shingle": positions.shingle[idx],
            "holders": frequencies[idx],
            "max_variety": np.maximum.reduceat(max_cardinality, group_starts),
            "low": starts[group_starts] - positions.bounds[row],
            "high": starts[group_starts + group_sizes - 1] - positions.bounds[row],
        }
    )


def _find_candidate_pairs(probes: DataFrame, postings: DataFrame) -> DataFrame:
    """Join probes to postings with a lower document id and return `(stretch, partner, low, high)`."""
    return (
        join_findings(probes, postings, on=["shingle"])
        .filter("source < id AND variety <= max_variety")
        .groupBy("stretch", "partner")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
    )


def _verify_candidate_pairs(
    candidates: DataFrame,
    queries: DataFrame,
    segments: DataFrame,
    rule: PassageMatchConfig,
) -> DataFrame:
    """Return `(*DOC_KEY, source, start, end)` for spans that match any passage of a candidate."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["other"], 1 << 19):
                yield _compare_segment_pairs(batch[chunk], rule)

    query_shingles = F.expr(
        f"substring(shingles, 8 * low + 1, 8 * (high - low + {rule.width}))"
    )
    sources = segments.selectExpr("stretch AS partner", "source", "shingles AS other")
    pairs = join_findings(candidates, queries, on=["stretch"]).select(
        *DOC_KEY,
        "partner",
        F.expr("first + low AS offset"),
        query_shingles.alias("own"),
    )
    pairs = repartition_fixed(
        join_findings(pairs, sources, on=["partner"]), *DOC_KEY, "source", "offset"
    )
    return pairs.mapInArrow(
        compare_batches, "id long, digest long, source long, start long, end long"
    )


def _compare_segment_pairs(
    pairs: pa.RecordBatch, rule: PassageMatchConfig
) -> pa.RecordBatch:
    """Prefilter all pairs in one vectorized pass, then compare the remaining passages per pair."""
    sides, bounds = zip(
        *(column_to_numpy(pairs[side], np.int64) for side in ("own", "other"))
    )
    rows = [
        np.arange(len(pairs)).repeat(np.diff(side_bounds)) for side_bounds in bounds
    ]
    # Salt the shingles per pair so that they can only match the other side of the same pair.
    query, other = (
        side + pair_idx * GOLDEN_GAMMA.astype(np.int64)
        for side, pair_idx in zip(sides, rows)
    )
    query_ranges = _filter_by_shingle_overlap(query, rows[0], other, rule)
    other_ranges = _filter_by_shingle_overlap(other, rows[1], query, rule)
    shift = pairs["offset"].to_numpy() + query_ranges[:, 0] - bounds[0][:-1]
    candidate_rows = np.flatnonzero((query_ranges[:, 1] > 0) & (other_ranges[:, 1] > 0))
    spans = [
        _find_matching_word_spans(
            query[slice(*query_ranges[row])], other[slice(*other_ranges[row])], rule
        )
        + shift[row]
        for row in candidate_rows
    ]
    matches = pairs.select([*DOC_KEY, "source"]).take(
        candidate_rows.repeat([pair_spans.shape[1] for pair_spans in spans])
    )
    starts, ends = np.hstack([np.empty((2, 0), np.int64), *spans])
    return matches.append_column("start", pa.array(starts)).append_column(
        "end", pa.array(ends)
    )


def _filter_by_shingle_overlap(
    shingles: np.ndarray, rows: np.ndarray, other: np.ndarray, rule: PassageMatchConfig
) -> np.ndarray:
    """Return, per row, the range of `shingles` spanning passages with enough overlap with `other`."""
    is_shared = pc.is_in(shingles, pa.array(other)).to_numpy(zero_copy_only=False)
    # Dictionary codes are assigned in order of first occurrence.
    max_codes = np.maximum.accumulate(pc.dictionary_encode(shingles).indices.to_numpy())
    is_new_unshared = ~is_shared & (np.diff(max_codes, prepend=-1) > 0)
    max_shared, min_unshared = (
        cumsum[rule.width :] - cumsum[: -rule.width]
        for cumsum in map(bounds_of, (is_shared, is_new_unshared))
    )
    within_row = rows[: len(max_shared)] == rows[rule.width - 1 :]
    starts = np.flatnonzero(
        within_row
        & (max_shared >= rule.similarity * (max_shared + min_unshared) - _ROUNDING)
    )
    ranges = np.tile([len(shingles), 0], (rows[-1] + 1, 1))
    np.minimum.at(ranges[:, 0], rows[starts], starts)
    np.maximum.at(ranges[:, 1], rows[starts], starts + rule.width)
    return ranges


def _find_matching_word_spans(
    query: np.ndarray, other: np.ndarray, rule: PassageMatchConfig
) -> np.ndarray:
    """Return word spans (rows `start, end`) of trimmed `query` passages matching any in `other`."""
    shingles, codes = np.unique_inverse(np.concatenate([query, other]))

    def build_membership_matrix(shingle_codes: np.ndarray) -> np.ndarray:
        """Return a boolean matrix marking the shingles that each passage contains."""
        counts = np.zeros((len(shingle_codes) + 1, len(shingles)), np.int16)
        counts[np.arange(1, len(counts)), shingle_codes] = 1
        np.cumsum(counts, axis=0, out=counts)
        return counts[rule.width :] > counts[: -rule.width]

    query_sets = build_membership_matrix(codes[: len(query)])
    other_sets = build_membership_matrix(codes[len(query) :])
    # Drop consecutive passages with the same shingle set; repetitive text has long runs of them.
    other_sets = other_sets[
        np.append(True, (other_sets[1:] != other_sets[:-1]).any(axis=1))
    ]
    intersection = query_sets.astype(np.float32) @ other_sets.T.astype(np.float32)
    union = (
        np.count_nonzero(query_sets, axis=1)[:, None]
        + np.count_nonzero(other_sets, axis=1)
        - intersection
    )
    starts, other_idx = np.nonzero(intersection / union >= rule.similarity)

    is_shared = other_sets[
        other_idx[:, None], codes[starts[:, None] + np.arange(rule.width)]
    ]
    first = is_shared.argmax(axis=1)
    last = rule.width - 1 - is_shared[:, ::-1].argmax(axis=1)
    start_counts, end_counts = (
        np.bincount(starts + offset, minlength=len(query) + rule.shingle_words)
        for offset in (first, last + rule.shingle_words)
    )
    return (
        np.flatnonzero(np.diff((start_counts - end_counts).cumsum() > 0, prepend=False))
        .reshape(-1, 2)
        .T
    )
