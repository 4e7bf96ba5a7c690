"""Pairwise comparison of queries and targets that share a key, in tiles of bounded size.

A join would produce one row per pair. Instead, each task receives both sides, compares them as
arrays and emits only the results. Both sides are in one DataFrame, with `asks` true for queries.
"""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.functions.arrays import find_run_starts
from shelfwise.plans.joins import explode_salts, hash_salt, repartition_fixed
from shelfwise.plans.lineage import materialize

# Approximate maximum number of rows per side (queries or targets) in a tile.
TILE_SIDE = 2048
# Smaller tiles are batched together, since per-call overhead dominates for tiny tiles.
BUNDLE_ROWS = 256


def count_join_sides(rows: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    """Count `queries` and `targets` and compute `extra_aggs` for each key present on both sides."""
    is_query = F.col("asks")
    counts = F.count_if(is_query).alias("queries"), F.count_if(~is_query).alias(
        "targets"
    )
    return (
        rows.groupBy(key)
        .agg(*counts, *extra_aggs)
        .filter("queries > 0 AND targets > 0")
    )


def groups_to_split(
    groups: DataFrame,
    get_subgroups: Callable[[DataFrame], DataFrame],
    cost_factor: float = 1,
) -> DataFrame | None:
    """Return the groups that are cheaper to process as subgroups, or `None` if there are none.

    `groups` is the output of `count_join_sides` on an array column `group`. Only groups that exceed
    one tile on both sides have quadratic cost. `get_subgroups` returns their rows with one more
    element in `group`; the cost of those subgroups is multiplied by `cost_factor`.
    """
    oversized = groups.filter(F.least("queries", "targets") > TILE_SIDE)
    if oversized.isEmpty():
        return None
    unsplit_cost = F.col("queries") * _num_splits("targets") + F.col(
        "targets"
    ) * _num_splits("queries")
    costs = (
        count_join_sides(get_subgroups(oversized), "group")
        .groupBy(F.expr("slice(group, 1, size(group) - 1) AS group"))
        .agg((F.sum(unsplit_cost) * cost_factor).alias("cost"))
    )
    is_cheaper = F.col("queries") + F.coalesce("cost", F.lit(0)) < unsplit_cost
    to_split = materialize(
        oversized.join(costs, "group", "left").filter(is_cheaper).drop("cost")
    )
    return None if to_split.isEmpty() else to_split


def assign_tiles(rows: DataFrame, key: str, salt_by: str) -> DataFrame:
    """Replicate rows so that every query-target pair within a key shares one `tile`.

    `rows` must include the counts from `count_join_sides`.
    """

    def by_side(query_value: Column | str, target_value: Column | str) -> Column:
        return F.when(F.col("asks"), query_value).otherwise(target_value)

    grid_rows = _num_splits("queries")
    grid_cols = _num_splits("targets")
    other_salt = F.col("_met")
    salt = hash_salt(by_side(grid_rows, grid_cols), salt_by)
    return (
        rows.withColumn("_met", explode_salts(by_side(grid_cols, grid_rows)))
        .withColumn(
            "tile",
            F.xxhash64(key, by_side(salt, other_salt), by_side(other_salt, salt)),
        )
        .drop("_met", "queries", "targets")
    )


def map_tiles(
    rows: DataFrame,
    compare: Callable[[pa.Table], Iterable[pa.Table]],
    schema: StructType | str,
    tasks: int = 1,
) -> DataFrame:
    """Apply `compare` to Arrow tables that each contain one or more complete tiles."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_group in _group_batches(batches):
            for table in compare(pa.Table.from_batches(batch_group).combine_chunks()):
                yield from table.to_batches()

    return (
        repartition_fixed(rows, "tile", tasks=tasks)
        .sortWithinPartitions("tile")
        .mapInArrow(process_partition, schema)
    )


def _group_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    buffer, buffered_rows = [], 0
    for batch in filter(len, batches):
        tile_starts = find_run_starts(batch.select(["tile"])).tolist()
        offset = 0
        continues_tile = bool(buffer) and buffer[-1]["tile"][-1] == batch["tile"][0]
        for start in tile_starts[continues_tile:]:
            if buffered_rows + start - offset >= BUNDLE_ROWS:
                yield [*buffer, batch[offset:start]]
                buffer, buffered_rows, offset = [], 0, start
        buffer.append(batch[offset:])
        buffered_rows += len(batch) - offset
    if buffer:
        yield buffer


def _num_splits(count_col: str) -> Column:
    return F.ceil(F.col(count_col) / TILE_SIDE)
