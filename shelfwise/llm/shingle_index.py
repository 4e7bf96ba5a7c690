"""Inverted index from shingles to text segments that avoids materializing a row per shingle.

Each *block* of segments pre-aggregates its shingle stats and shuffles them, packed, to hash
*buckets*. Each bucket merges the stats and returns totals for shingles that occur under multiple
ids. Even a shingle found in a third of all segments therefore adds only one entry per block to its
bucket, and postings are materialized only for the few shingles that are looked up.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.arrays import mix64
from shelfwise.llm.storage import checkpoint_packed
from shelfwise.llm.vectors import numpy_to_binary_column, column_to_numpy, runs
from shelfwise.plans.joins import shuffle_partitions

SHINGLES_PER_BUCKET = 1 << 19

# `holders`: segment count; `earliest`: lowest document id; `mixed`: occurs under multiple ids.
SHINGLE_STATS_DTYPE = np.dtype(
    [
        ("shingle", "<i8"),
        ("holders", "<i8"),
        ("earliest", "<i8"),
        ("least_variety", "<i2"),
        ("mixed", "?"),
    ]
)
_PACKED_STATS_SCHEMA = "block long, bucket long, tallies binary"


class ShinglePositions:
    """The flattened shingles of a batch of segments, with per-position metadata.

    Each position has its `row`, its `id` and the `previous` position of the same shingle, or -1.
    `fresh` marks a shingle's first occurrence in its segment. `variety` is a lower bound on the
    number of distinct shingles in any passage of the segment.
    """

    def __init__(self, segments: pa.RecordBatch, width: int):
        self.shingle, self.bounds = column_to_numpy(segments["shingles"], np.int64)
        self.row = np.arange(len(segments)).repeat(np.diff(self.bounds))
        self.id = segments["id"].to_numpy()[self.row]
        order = self.shingle.argsort(stable=True)
        self.previous = np.full(len(self.row), -1)
        duplicate_idx = np.flatnonzero(np.diff(self.shingle[order]) == 0)
        self.previous[order[duplicate_idx + 1]] = order[duplicate_idx]
        self.fresh = self.previous < self.bounds[self.row]
        duplicate_counts = np.bincount(self.row[~self.fresh], minlength=len(segments))
        self.variety = np.maximum(width - duplicate_counts, 1)[self.row]


class ShingleIndex:
    """Index of shared shingles in a materialized `(block, stretch, id, first, end, shingles)` table.

    A block must fit in one task, and its rows should be contiguous. `totals` is checkpointed.
    """

    def __init__(self, segments: DataFrame, width: int):
        n_words = segments.agg(F.sum(F.col("end") - F.col("first"))).first()[0] or 0
        n_buckets = max(n_words // SHINGLES_PER_BUCKET, shuffle_partitions(segments))

        def compute_partial_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, count in zip(*runs(batch["block"].to_numpy())):
                    yield _compute_block_stats(
                        batch.slice(start, count), width, n_buckets
                    )

        self._stretches = segments.select("block", "stretch", "id", "shingles")
        self._width, self._buckets = width, n_buckets
        partial_stats = self._stretches.mapInArrow(
            compute_partial_stats, _PACKED_STATS_SCHEMA
        )
        self.totals = checkpoint_packed(
            partial_stats.groupBy("bucket").applyInArrow(
                _resolve_shared_totals, _PACKED_STATS_SCHEMA
            )
        )

    def annotated(
        self, segments: DataFrame, select_rows: Callable[[pa.RecordBatch], np.ndarray]
    ) -> DataFrame:
        """Add packed per-position `holders` and `least_variety`, then filter by `select_rows`.

        `select_rows` returns the indices of the rows to keep. `holders` is 0 for a shingle that
        does not occur under an id lower than the segment's own.
        """

        def annotate(block: pa.RecordBatch, totals: np.ndarray) -> pa.RecordBatch:
            shingles, bounds = column_to_numpy(block["shingles"], np.int64)
            stats = _lookup_totals(shingles, totals)
            occurs_earlier = stats["earliest"] < block["id"].to_numpy().repeat(
                np.diff(bounds)
            )
            for name in ("holders", "least_variety"):
                block = block.append_column(
                    name, numpy_to_binary_column(stats[name] * occurs_earlier, bounds)
                )
            return block.take(select_rows(block))

        schema = f"{segments.schema.toNullable().toDDL()}, holders binary, least_variety binary"
        return _by_block(segments, self.totals, annotate, schema)

    def offers(self, probes: DataFrame, sample_size: int) -> DataFrame:
        """Return postings `(shingle, partner, source, variety)` for the shingles in `probes`.

        Each shingle yields its earliest segment and about `sample_size` others, or all of its
        segments if there are no more than that.
        """
        width = self._width

        def sample_postings(
            block: pa.RecordBatch, totals: np.ndarray
        ) -> pa.RecordBatch:
            shingles, bounds = column_to_numpy(block["shingles"], np.int64)
            matched_idx = np.flatnonzero(
                pc.is_in(shingles, pa.array(totals["shingle"].copy()))
            )
            block = block.take(np.unique(bounds.searchsorted(matched_idx, "right") - 1))
            positions = ShinglePositions(block, width)
            stats = _lookup_totals(positions.shingle, totals)
            sample_rank = (
                (mix64(positions.id.view(np.uint64)) >> 32) / 2**32 * stats["holders"]
            )
            is_sampled = (positions.id == stats["earliest"]) | (
                sample_rank < sample_size
            )
            idx = np.flatnonzero(positions.fresh & (stats["holders"] > 0) & is_sampled)
            return pa.record_batch(
                {
                    "shingle": positions.shingle[idx],
                    "partner": block["stretch"].take(positions.row[idx]),
                    "source": positions.id[idx],
                    "variety": positions.variety[idx],
                }
            )

        bucket = F.shiftright(F.shiftright("shingle", 32) * self._buckets, 32)
        probes_by_bucket = (
            probes.select("shingle")
            .distinct()
            .withColumn("bucket", bucket)
            .groupBy("bucket")
        )
        totals = probes_by_bucket.cogroup(self.totals.groupBy("bucket")).applyInArrow(
            _filter_packed_stats, _PACKED_STATS_SCHEMA
        )
        schema = "shingle long, partner long, source long, variety long"
        return _by_block(self._stretches, totals, sample_postings, schema)


def _by_block(
    segments: DataFrame, packed_stats: DataFrame, func: Callable, schema: str
) -> DataFrame:
    """Cogroup segments and their shingle stats by block, and apply `func` to each block."""

    def process_block(block: pa.Table, block_stats: pa.Table) -> pa.Table:
        batch = pa.record_batch(
            [column.combine_chunks() for column in block.columns], block.column_names
        )
        return pa.table(
            func(
                batch,
                column_to_numpy(
                    block_stats["tallies"].combine_chunks(), SHINGLE_STATS_DTYPE
                )[0],
            )
        )

    return (
        segments.groupBy("block")
        .cogroup(packed_stats.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def _compute_block_stats(
    block: pa.RecordBatch, width: int, n_buckets: int
) -> pa.RecordBatch:
    """Compute a block's shingle stats, packed by bucket. Each shingle counts once per segment."""
    positions = ShinglePositions(block, width)
    stats = np.zeros(np.count_nonzero(positions.fresh), SHINGLE_STATS_DTYPE)
    stats["holders"] = 1
    stats["shingle"], stats["earliest"], stats["least_variety"] = (
        column[positions.fresh]
        for column in (positions.shingle, positions.id, positions.variety)
    )
    totals, _ = _aggregate_stats(stats)
    bucket = (totals["shingle"] >> 32) * n_buckets >> 32
    bucket_starts, _ = runs(bucket)
    return pa.record_batch(
        {
            "block": pa.repeat(block["block"][0], len(bucket_starts)),
            "bucket": bucket[bucket_starts],
            "tallies": numpy_to_binary_column(
                totals, np.append(bucket_starts, len(totals))
            ),
        }
    )


def _resolve_shared_totals(bucket: pa.Table) -> pa.Table:
    """Return, for each block, the global totals of its shingles that occur under multiple ids."""
    stats, bounds = column_to_numpy(
        bucket["tallies"].combine_chunks(), SHINGLE_STATS_DTYPE
    )
    totals, inverse = _aggregate_stats(stats)
    shared_idx = np.flatnonzero(totals["mixed"][inverse])
    return _repack_stats(
        bucket, totals.take(inverse[shared_idx]), shared_idx.searchsorted(bounds)
    )


def _filter_packed_stats(wanted: pa.Table, bucket: pa.Table) -> pa.Table:
    """Filter a bucket's packed stats to the shingles in `wanted`."""
    totals, bounds = column_to_numpy(
        bucket["tallies"].combine_chunks(), SHINGLE_STATS_DTYPE
    )
    matched_idx = np.flatnonzero(
        pc.is_in(totals["shingle"].copy(), wanted["shingle"].combine_chunks())
    )
    return _repack_stats(
        bucket, totals.take(matched_idx), matched_idx.searchsorted(bounds)
    )


def _repack_stats(table: pa.Table, stats: np.ndarray, bounds: np.ndarray) -> pa.Table:
    keys = table.drop_columns("tallies")
    packed = numpy_to_binary_column(stats, bounds)
    return keys.append_column("tallies", packed).filter(np.diff(bounds) > 0)


def _aggregate_stats(stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate by shingle. Return the sorted totals and each input entry's index into them."""
    order = stats["shingle"].argsort()
    stats = stats.take(order)
    group_starts, group_sizes = runs(stats["shingle"])
    totals = stats.take(group_starts)
    totals["holders"] = np.add.reduceat(stats["holders"], group_starts)
    for name in ("earliest", "least_variety"):
        totals[name] = np.minimum.reduceat(stats[name], group_starts)
    has_higher_id = stats["earliest"] > totals["earliest"].repeat(group_sizes)
    totals["mixed"] = np.logical_or.reduceat(
        stats["mixed"] | has_higher_id, group_starts
    )
    inverse = np.empty_like(order)
    inverse[order] = np.arange(len(group_starts)).repeat(group_sizes)
    return totals, inverse


def _lookup_totals(shingles: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Look up the totals for each shingle, returning zeros for missing shingles."""
    idx = pc.index_in(shingles, pa.array(totals["shingle"].copy())).fill_null(
        len(totals)
    )
    return np.append(totals, np.zeros(1, SHINGLE_STATS_DTYPE)).take(idx.to_numpy())
