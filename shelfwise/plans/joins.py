"""Join and partitioning helpers for skewed keys."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

ROWS_PER_SALT = 512
# Ranks up to 2 ** FIRST_PAGE_BITS share the first page; each later page doubles the rank limit.
FIRST_PAGE_BITS = 5
# Number of top entries to broadcast when all requests read the same ranked list.
BROADCAST_RANKS = 1024
TILED_ROWS_PER_TASK = 100_000
# Each key sets three bits in one Bloom filter word. A saturated filter only adds false positives.
KEYS_PER_WORD = 8
MAX_FILTER_WORDS = 1 << 20
# Larger than the partition count of any shuffle.
ALL_PARTITIONS = 1 << 20


def repartition_fixed(rows: DataFrame, *keys: str, tasks: int = 1) -> DataFrame:
    """Repartition to the session's full shuffle partition count, regardless of data size.

    Adaptive query execution (AQE) sizes tasks by their input, which underestimates steps that
    multiply rows. Pass a higher `tasks` if the data needs more partitions than the session uses.
    """
    return rows.repartition(max(shuffle_partitions(rows), tasks), *keys)


def ensure_min_partitions(rows: DataFrame, *keys: str, tasks: int) -> DataFrame:
    """Repartition by `keys` into `tasks` partitions if the session would shuffle into fewer."""
    return rows.repartition(tasks, *keys) if tasks > shuffle_partitions(rows) else rows


def skew_safe_join(
    rows: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed rows to a lookup table just aggregated or ranked by the join key.

    Spark would reuse the lookup's partitioning, but AQE splits a hot key only when both sides come
    directly from a shuffle. The `coalesce` merges no partitions; it only prevents that reuse.
    """
    return rows.join(lookup.coalesce(ALL_PARTITIONS), on, how)


def with_keys_of(rows: DataFrame, others: DataFrame, key: Sequence[str]) -> DataFrame:
    """Semi join, using a Bloom filter to avoid shuffling most unmatched `rows`."""
    return split_by_bloom_filter(rows, others, key)[0].join(
        others, list(key), "left_semi"
    )


def without_keys_of(
    rows: DataFrame, others: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Anti join, using a Bloom filter to avoid shuffling most unmatched `rows`.

    Scans `rows` twice.
    """
    candidates, unmatched = split_by_bloom_filter(rows, others, key)
    return candidates.join(others, list(key), "left_anti").unionByName(unmatched)


def split_by_bloom_filter(
    rows: DataFrame, others: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` by a Bloom filter of `others` into possible matches and definite non-matches."""
    # Equal values of different types have different hashes.
    if rows.select(*key).dtypes != others.select(*key).dtypes:
        return rows, rows.limit(0)
    key_hash = F.xxhash64(*key)
    num_words = min(others.count() // KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    word_index = F.pmod(F.shiftright(key_hash, 18), F.lit(num_words)).alias("_word")
    offsets = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    one = F.lit(1).cast("long")
    bit1, bit2, bit3 = (F.call_function("shiftleft", one, offset) for offset in offsets)
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = others.groupBy(word_index).agg(F.bit_or(mask).alias("_held"))
    joined = rows.select("*", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    may_match = F.col("_held").bitwiseAND(mask).eqNullSafe(mask)
    return tuple(
        joined.filter(cond).drop("_word", "_held") for cond in (may_match, ~may_match)
    )


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, or its default parallelism if unset."""
    spark = rows.sparkSession
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(configured or spark.sparkContext.defaultParallelism)


def num_salts(rows: Column) -> Column:
    """Return the number of salt buckets for a group with this row count."""
    return F.ceil(rows / ROWS_PER_SALT)


def hash_salt(num_buckets: Column, salt_by: str) -> Column:
    """Hash the `salt_by` column to a deterministic salt from 0 to `num_buckets - 1`."""
    return F.pmod(F.xxhash64(salt_by), num_buckets).cast("int")


def explode_salts(num_buckets: Column) -> Column:
    """Replicate a row for every salt from 0 to `num_buckets - 1`."""
    return F.explode(F.sequence(F.lit(0), (num_buckets - 1).cast("int")))


def salted_join(
    left: DataFrame, right: DataFrame, key: str, size: str, salt_by: str
) -> DataFrame:
    """Inner join with salting, spreading a hot key's right-side rows across tasks.

    Both sides must have the `size` column: the key's right-side row count or an upper bound on it.
    """
    num_buckets = num_salts(F.col(size))
    left = repartition_fixed(
        left.withColumn("_salt", explode_salts(num_buckets)), key, "_salt"
    )
    right = repartition_fixed(
        right.withColumn("_salt", hash_salt(num_buckets, salt_by)).drop(size),
        key,
        "_salt",
    )
    return left.join(right.hint("merge"), [key, "_salt"]).drop("_salt")


def join_prefix(
    requests: DataFrame,
    ranked: DataFrame,
    keys: Sequence[str],
    length: Column,
    rank: str = "rank",
) -> DataFrame:
    """Join each request to the top `length` rows of the ranked list for its keys.

    Lists are joined by page, so cost scales with the requested length rather than the list size.
    Without keys, the join would be skewed towards the first pages, so those are broadcast.
    """

    def page_index(position: Column) -> Column:
        bits = F.ceil(F.log2(F.greatest(position, F.lit(1))))
        return F.greatest(bits - FIRST_PAGE_BITS, F.lit(0)).cast("int")

    def join_by_page(left: DataFrame, right: DataFrame) -> DataFrame:
        return (
            left.withColumn("_page", explode_salts(page_index(length) + 1))
            .join(right.withColumn("_page", page_index(F.col(rank))), [*keys, "_page"])
            .filter(F.col(rank) <= length)
            .drop("_page")
        )

    if keys:
        return join_by_page(requests, ranked)
    in_head = F.col(rank) <= BROADCAST_RANKS
    tail_matches = join_by_page(
        requests.filter(length > BROADCAST_RANKS), ranked.filter(~in_head)
    )
    return join_by_page(requests, F.broadcast(ranked.filter(in_head))).union(
        tail_matches
    )


class Tiles:
    """Block partitioning that pairs query blocks with target blocks within each `cell`.

    A tile holds up to about `height` queries and `width` targets, so a task can multiply them as
    two matrices and emit a summary instead of every pair. Cell ids range from 0 to a few thousand.
    With few queries, tiles shrink down to `min_height` to keep all cores busy. `shipped` is the
    total row count across all tiles.
    """

    def __init__(
        self,
        queries: DataFrame,
        targets: DataFrame,
        height: int,
        width: int,
        min_height: int | None = None,
    ):
        sides = queries.selectExpr("cell", "1 AS queries", "0 AS targets").union(
            targets.selectExpr("cell", "0", "1")
        )
        counts = sides.groupBy("cell").sum("queries", "targets").collect()
        query_counts, target_counts = np.zeros(
            (2, max((row.cell for row in counts), default=0) + 1), np.int64
        )
        for cell, *sizes in counts:
            query_counts[cell], target_counts[cell] = sizes
        tasks = shuffle_partitions(queries)
        parallelism = min(tasks, queries.sparkSession.sparkContext.defaultParallelism)
        height = min(
            height,
            max(min_height or height // 8, query_counts.sum() // parallelism) + 1,
        )
        grid_rows = query_counts // height + 1
        grid_cols = target_counts // width + 1
        self.shipped = int((query_counts * grid_cols + target_counts * grid_rows).sum())
        self._tasks = max(tasks, self.shipped // TILED_ROWS_PER_TASK)
        tile_offsets = (grid_rows * grid_cols).cumsum() - grid_rows * grid_cols
        self._down, self._across, self._first = (
            F.get(F.lit(per_cell), "cell")
            for per_cell in (grid_rows, grid_cols, tile_offsets)
        )

    def place(
        self, rows: DataFrame, row_by: str | None = None, column_by: str | None = None
    ) -> DataFrame:
        """Assign rows to tiles, replicating them along any axis that has no column to hash on."""
        axes = (
            ("tile_row", self._down, row_by),
            ("tile_column", self._across, column_by),
        )
        for axis, size, salt_by in axes:
            rows = rows.withColumn(
                axis, hash_salt(size, salt_by) if salt_by else explode_salts(size)
            )
        tile = self._first + F.col("tile_row") * self._across + F.col("tile_column")
        return rows.withColumns(
            {"tile": tile, "task": (tile % self._tasks).cast("int")}
        )

    def group(self, tiled: DataFrame) -> GroupedData:
        """Distribute tiles evenly across partitions and group by tile.

        Columns are re-aliased so that a DataFrame can be cogrouped with itself.
        """
        partitioned = tiled.toDF(*tiled.columns).repartitionById(self._tasks, "task")
        return partitioned.groupBy("tile", "task")
