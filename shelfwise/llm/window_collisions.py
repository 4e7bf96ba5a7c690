"""Find candidate passages whose MinHash values collide with earlier ones under enough functions.

There is about one compact window per three words, too many to store as rows, so they are shuffled
as packed arrays. Each *block* of texts sends only its first window per signature as a query to
that signature's *bucket*, which responds with the first occurrence in the whole corpus. This
limits skew: even a signature found in a third of all documents adds only one entry per block to
its bucket, so every group fits in a task.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.arrays import flat, to_list_array
from shelfwise.llm.compact_windows import (
    WINDOW_DTYPE,
    PassageMatchConfig,
    compact_windows,
)
from shelfwise.llm.documents import DOC_KEY
from shelfwise.llm.storage import checkpoint_packed, step
from shelfwise.llm.vectors import (
    numpy_to_binary_column,
    bounds_of,
    chunk_slices,
    column_to_numpy,
    concat_ranges,
    runs,
)
from shelfwise.plans.joins import shuffle_partitions
from shelfwise.plans.lineage import release

# Split candidates into tiles of this many start positions, so rows don't grow with document length.
TILE = 256
BLOCK_BYTES = 8 << 20
WINDOWS_PER_BUCKET = 1 << 20
# Shuffle the buckets in this many passes to limit peak disk usage.
WAVES = 2

# Query record. `mixed` is true if the signature occurs under multiple ids in the block. `tag` is the
# top 16 bits of a digest, which distinguish texts that share an id at a quarter of the size.
QUESTION = np.dtype(
    [*WINDOW_DTYPE.descr, ("id", "<i8"), ("tag", "<i2"), ("mixed", "?")]
)
TAG_SHIFT = 48
# Response record. `source` is the id of the signature's first occurrence; `holder` packs that
# window's tag into the high 32 bits and its centre into the low 32 bits.
ANSWER = np.dtype([*WINDOW_DTYPE.descr, ("source", "<i8"), ("holder", "<i8")])
_PARCELS = "block long, bucket long, windows binary, id array<long>, digest array<long>"
_CANDIDATES = (
    "id long, digest long, source long, tag long, shift long, first long, last long"
)


def find_candidate_passages(texts: DataFrame, rule: PassageMatchConfig) -> DataFrame:
    """Return `(*DOC_KEY, source, tag, shift, first, last)` candidates for `(*DOC_KEY, text)` rows.

    Each row covers the passages starting at shingles `first` through `last`, all within one tile.
    They should be compared with the passages offset by `shift` shingles in the texts with id
    `source` and that `tag`. Rows with a null `source` cover every passage with enough MinHash
    values that also occur under other ids, so they include both sides of every colliding pair.
    """
    # A word takes at least two bytes and produces about 2 / width windows per hash function.
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_buckets = max(
        total_bytes * rule.hashes // rule.width // WINDOWS_PER_BUCKET,
        shuffle_partitions(texts),
    )

    def pack_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"], BLOCK_BYTES):
                yield from _bucket_signature_queries(batch[chunk], rule, num_buckets)

    numbered_texts = texts.withColumn("block", F.monotonically_increasing_id())
    packed_windows = checkpoint_packed(
        numbered_texts.mapInArrow(pack_windows, _PARCELS)
    )
    response_dfs = [
        checkpoint_packed(
            packed_windows.filter(f"bucket % {WAVES} = {pass_index}")
            .drop(*DOC_KEY)
            .groupBy("bucket")
            .applyInArrow(_find_first_occurrences, "block long, windows binary")
        )
        for pass_index in range(WAVES)
    ]
    candidates = step(
        packed_windows.filter("bucket IS NULL")
        .groupBy("block")
        .cogroup(reduce(DataFrame.union, response_dfs).groupBy("block"))
        .applyInArrow(
            lambda home, packed_responses: _interval_join(home, packed_responses, rule),
            _CANDIDATES,
        )
    )
    for df in (packed_windows, *response_dfs):
        release(df)
    return candidates


def _bucket_signature_queries(
    block: pa.RecordBatch, rule: PassageMatchConfig, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield a block's queries by bucket, then a null-bucket row of its keys and remaining windows."""
    doc_keys = np.column_stack([block[name].to_numpy() for name in DOC_KEY])
    doc_keys, row_indices = np.unique(doc_keys, axis=0, return_index=True)
    windows = compact_windows(block["text"].take(row_indices), rule)
    windows = windows.take(windows["signature"].argsort())
    group_starts, sizes = runs(windows["signature"])
    first_indices = _argmin_per_group(
        windows["text"].astype(np.int64) << 32 | windows["centre"], group_starts, sizes
    )
    ids = doc_keys[windows["text"], 0]
    has_multiple_ids = np.maximum.reduceat(ids, group_starts) > ids[first_indices]
    tags = doc_keys[windows["text"][first_indices], 1] >> TAG_SHIFT
    queries = _with_fields(
        windows.take(first_indices),
        QUESTION,
        id=ids[first_indices],
        tag=tags,
        mixed=has_multiple_ids,
    )

    bucket_ids = ((queries["signature"] >> 32) * num_buckets >> 32).view(np.int64)
    bucket_starts, _ = runs(bucket_ids)
    block_id = block["block"][0]
    null_keys = [pa.nulls(len(bucket_starts), pa.list_(pa.int64()))] * len(DOC_KEY)
    packed = numpy_to_binary_column(queries, np.append(bucket_starts, len(queries)))
    column_names = ["block", "bucket", "windows", *DOC_KEY]
    yield pa.record_batch(
        [
            pa.repeat(block_id, len(bucket_starts)),
            bucket_ids[bucket_starts],
            packed,
            *null_keys,
        ],
        column_names,
    )

    remaining_windows = np.delete(windows, first_indices)
    packed = numpy_to_binary_column(
        remaining_windows, np.array([0, len(remaining_windows)])
    )
    block_keys = (to_list_array(column[None]) for column in doc_keys.T)
    yield pa.record_batch(
        [pa.repeat(block_id, 1), pa.nulls(1, pa.int64()), packed, *block_keys],
        column_names,
    )


def _find_first_occurrences(bucket: pa.Table) -> pa.Table:
    """Return, per block, the first occurrence of each queried signature shared by multiple ids."""
    queries, offsets = column_to_numpy(bucket["windows"].combine_chunks(), QUESTION)
    order = queries["signature"].argsort()
    group_starts, sizes = runs(queries["signature"][order])
    ids = queries["id"][order]
    locations = (queries["tag"].astype(np.int64) << 32 | queries["centre"])[order]
    source_ids = np.minimum.reduceat(ids, group_starts)
    is_later = ids > source_ids.repeat(sizes)
    source_locations = np.minimum.reduceat(
        np.where(is_later, np.iinfo(np.int64).max, locations), group_starts
    )
    is_shared = np.logical_or.reduceat(is_later | queries["mixed"][order], group_starts)

    group_ids = np.empty_like(order)
    group_ids[order] = np.arange(len(group_starts)).repeat(sizes)
    shared_indices = np.flatnonzero(is_shared[group_ids])
    source_fields = {
        "source": source_ids[group_ids[shared_indices]],
        "holder": source_locations[group_ids[shared_indices]],
    }
    responses = _with_fields(queries.take(shared_indices), ANSWER, **source_fields)
    offsets = shared_indices.searchsorted(offsets)
    packed_responses = pa.table(
        {
            "block": bucket["block"],
            "windows": numpy_to_binary_column(responses, offsets),
        }
    )
    return packed_responses.filter(np.diff(offsets) > 0)


def _interval_join(
    home: pa.Table, packed_responses: pa.Table, rule: PassageMatchConfig
) -> pa.Table:
    """Find a block's passages covered by enough colliding windows and align them with their sources.

    `home` is the block's null-bucket row, which holds its document keys and remaining windows.
    """
    ids, digests = (flat(home[name]) for name in DOC_KEY)
    matches = _links(home, packed_responses)
    locations = digests[matches["text"]] >> TAG_SHIFT << 32 | matches["centre"]
    is_later = (ids[matches["text"]] != matches["source"]) | (
        locations != matches["holder"]
    )

    # Assign the texts consecutive position ranges, each starting on a tile boundary.
    tiles_per_text = np.zeros(len(ids), np.int32)
    np.maximum.at(tiles_per_text, matches["text"], matches["centre"] // TILE + 1)
    text_offsets = bounds_of(tiles_per_text) * TILE
    centres = text_offsets[matches["text"]] + matches["centre"]
    min_starts, max_starts = (
        centres - matches["before"],
        centres + matches["after"] - rule.width + 1,
    )
    shared_ranges = _stretches(
        _colliding_starts(min_starts, max_starts, rule),
        text_offsets,
        ids,
        digests,
        rule,
    )
    matches, centres, min_starts, max_starts = (
        array[is_later] for array in (matches, centres, min_starts, max_starts)
    )
    starts = _colliding_starts(min_starts, max_starts, rule)

    # A shingle that occurs once in a text aligns all passages containing it, regardless of MinHash.
    _, _, inverse_indices, counts = np.unique_all(
        matches["signature"] + matches["text"].astype(np.uint64)
    )
    is_unique = counts[inverse_indices] == 1
    min_starts[is_unique] = np.maximum(
        centres - rule.width + 1, text_offsets[matches["text"]]
    )[is_unique]
    max_starts[is_unique] = centres[is_unique]
    tiles_per_match = max_starts // TILE - min_starts // TILE + 1
    match_indices, tile_ids = np.arange(len(matches)).repeat(
        tiles_per_match
    ), concat_ranges(min_starts // TILE, tiles_per_match)
    low = starts.searchsorted(np.maximum(min_starts[match_indices], tile_ids * TILE))
    high = (
        starts.searchsorted(
            np.minimum(max_starts[match_indices] + 1, (tile_ids + 1) * TILE)
        )
        - 1
    )
    match_indices, tile_ids, low, high = (
        column[low <= high] for column in (match_indices, tile_ids, low, high)
    )

    source_ids, (tags, source_centres) = matches["source"][match_indices], np.divmod(
        matches["holder"][match_indices], 2**32
    )
    shifts = source_centres - matches["centre"][match_indices]
    order = np.lexsort([shifts, tags.astype(np.int16), source_ids, tile_ids])
    group_starts, _ = runs(
        *(column[order] for column in (tile_ids, source_ids, tags, shifts))
    )
    first = np.minimum.reduceat(low[order], group_starts)
    last = np.maximum.reduceat(high[order], group_starts)
    representatives = order[group_starts]
    text_indices = matches["text"][match_indices[representatives]]
    aligned_ranges = pa.table(
        {
            "id": ids[text_indices],
            "digest": digests[text_indices],
            "source": source_ids[representatives],
            "tag": tags[representatives],
            "shift": shifts[representatives],
            "first": starts[first] - text_offsets[text_indices],
            "last": starts[last] - text_offsets[text_indices],
        }
    )
    return pa.concat_tables([aligned_ranges, shared_ranges], promote_options="default")


def _colliding_starts(
    min_starts: np.ndarray, max_starts: np.ndarray, rule: PassageMatchConfig
) -> np.ndarray:
    """Return the passage start positions covered by at least `rule.min_collisions` windows."""
    # Windows of the same hash function never share a passage, so the overlap depth equals the
    # number of colliding functions.
    size = max_starts.max(initial=0) + 2
    start_counts, end_counts = (
        np.bincount(positions, minlength=size)
        for positions in (min_starts, max_starts + 1)
    )
    return np.flatnonzero((start_counts - end_counts).cumsum() >= rule.min_collisions)


def _stretches(
    starts: np.ndarray,
    text_offsets: np.ndarray,
    ids: np.ndarray,
    digests: np.ndarray,
    rule: PassageMatchConfig,
) -> pa.Table:
    """Merge the starts of overlapping passages in each tile into `(*DOC_KEY, first, last)` ranges."""
    group_starts, sizes = runs(
        starts // TILE, (np.diff(starts, prepend=0) > rule.width).cumsum()
    )
    text_indices = text_offsets.searchsorted(starts[group_starts], "right") - 1
    first, last = (
        starts[indices] - text_offsets[text_indices]
        for indices in (group_starts, group_starts + sizes - 1)
    )
    return pa.table(
        {
            "id": ids[text_indices],
            "digest": digests[text_indices],
            "first": first,
            "last": last,
        }
    )


def _links(home: pa.Table, packed_responses: pa.Table) -> np.ndarray:
    """Return the responses, plus the block's remaining windows joined to them on signature."""
    responses, _ = column_to_numpy(packed_responses["windows"].combine_chunks(), ANSWER)
    responses = responses.take(responses["signature"].argsort())
    remaining_windows, _ = column_to_numpy(
        home["windows"].combine_chunks(), WINDOW_DTYPE
    )
    match_starts = remaining_windows["signature"].searchsorted(responses["signature"])
    match_counts = (
        remaining_windows["signature"].searchsorted(responses["signature"], "right")
        - match_starts
    )
    source_fields = {
        name: responses[name].repeat(match_counts) for name in ("source", "holder")
    }
    return np.append(
        responses,
        _with_fields(
            remaining_windows.take(concat_ranges(match_starts, match_counts)),
            ANSWER,
            **source_fields,
        ),
    )


def _argmin_per_group(
    values: np.ndarray, group_starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the index of each group's minimum. Values must be distinct within a group."""
    return np.flatnonzero(
        values == np.minimum.reduceat(values, group_starts).repeat(sizes)
    )


def _with_fields(
    windows: np.ndarray, dtype: np.dtype, **fields: np.ndarray
) -> np.ndarray:
    records = np.empty(len(windows), dtype)
    for name in dtype.names:
        records[name] = fields[name] if name in fields else windows[name]
    return records
