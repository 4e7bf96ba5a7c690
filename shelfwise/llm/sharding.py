"""Balanced sharding that keeps groups together, using longest-processing-time (LPT) scheduling.

LPT assigns groups, from largest to smallest, to the least-loaded shard (Graham, 1969). Groups of
equal size are interchangeable, so the heap runs over the histogram of sizes and only computes how
many groups of each size a shard receives. Spark then numbers the groups of each size and assigns
them. For `n` bytes of data the histogram has fewer than `sqrt(2n)` rows, and it is streamed.
"""

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.documents import join_findings, unwrap_rows, wrap_rows
from shelfwise.llm.storage import step
from shelfwise.plans.lineage import small_table
from shelfwise.plans.ranking import with_row_number, require_positive

# Flush the buffered schedule once it reaches this many (size, shard) entries.
ENTRIES_PER_WRITE = 500_000


def assign_shards(
    df: DataFrame, n_shards: int, group: Column, size: Column, order: str = "doc_id"
) -> DataFrame:
    """Add a zero-based `shard` and a contiguous, zero-based `slot` within that shard to every row.

    Rows with the same `group`, including null, share a shard and get consecutive slots by `order`.
    Use a hash rather than long text as the group key. Shard sizes differ by at most the size of the
    largest group. A null or negative `size` counts as 0. Among groups of equal size, lower keys go
    to lower shards, and ties in shard load go to the lower shard. Duplicate rows each count and get
    a slot. With fewer groups than shards, some shards stay empty. Rows are never split.
    """
    require_positive(shards=n_shards)
    weight = F.greatest(size.cast("long"), F.lit(0))
    rows = wrap_rows(
        df, group=F.struct(group.alias("value")), size=weight, order=F.col(order)
    )
    groups = step(rows.groupBy("group").agg(F.sum("size").alias("size")))

    shard_idx = F.size(F.filter("ends", lambda end: end < F.col("turn")))
    assignments = (
        step(with_row_number(groups, ["size"], ["group"], "turn"))
        .join(_build_schedule_table(groups, n_shards), "size")
        .select("group", F.col("takers")[shard_idx].alias("shard"))
    )
    sharded = join_findings(rows, step(assignments), on=["group"])
    numbered = with_row_number(
        sharded, ["shard"], ["group", F.asc_nulls_last("order")], "slot"
    )
    return unwrap_rows(numbered, shard=F.col("shard"), slot=F.col("slot") - 1)


def schedule_groups(
    histogram: Iterable[tuple[int, int]], n_shards: int
) -> Iterator[tuple[int, Counter]]:
    """Yield per-shard group counts for each `(size, n_groups)`, given in descending size order."""
    heap = [(0, shard) for shard in range(n_shards)]
    for size, n_groups in histogram:
        counts = Counter()
        if size == 0:
            counts[heap[0][1]] = n_groups
        elif n_groups > n_shards:
            level = _compute_water_fill_level(
                [load for load, _ in heap], size, n_groups
            )
            counts = +Counter({shard: (level - load) // size for load, shard in heap})
            heap = sorted((load + counts[shard] * size, shard) for load, shard in heap)
        for _ in range(n_groups - counts.total()):
            load, shard = heap[0]
            heapq.heapreplace(heap, (load + size, shard))
            counts[shard] += 1
        yield size, counts


def _compute_water_fill_level(loads: list[int], size: int, n_groups: int) -> int:
    """Return the load that the least-loaded shards would reach if the groups were divisible.

    The heap would fill every shard as far as possible without exceeding this level, so those
    assignments can be made in bulk. Fewer groups than shards remain afterwards.
    """
    totals = accumulate(sorted(loads))
    return min(
        (total + size * n_groups) // count for count, total in enumerate(totals, 1)
    )


def _build_schedule_table(groups: DataFrame, n_shards: int) -> DataFrame:
    """Return `(size, takers, ends)`: per size, shard `takers[i]` gets group ranks up to `ends[i]`."""
    spark = groups.sparkSession
    schema = "size long, takers array<int>, ends array<long>"
    histogram = groups.groupBy("size").count().sort(F.desc("size"))
    flushed, buffer, n_entries = [], [], 0
    for size, counts in schedule_groups(
        histogram.toLocalIterator(prefetchPartitions=True), n_shards
    ):
        shard_ids = sorted(counts)
        buffer.append(
            (size, shard_ids, list(accumulate(counts[shard] for shard in shard_ids)))
        )
        n_entries += len(shard_ids)
        if n_entries >= ENTRIES_PER_WRITE:
            flushed.append(step(small_table(spark, buffer, schema)))
            buffer, n_entries = [], 0
    return reduce(DataFrame.union, flushed, step(small_table(spark, buffer, schema)))
