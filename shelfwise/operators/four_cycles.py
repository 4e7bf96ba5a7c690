"""Find all pairs of sets that share at least two items, without a full self-join on item.

Two such sets and two of their shared items form a 4-cycle. Each cycle is enumerated once, from its
highest-degree vertex (Chiba and Nishizeki, 1985). Paths from that vertex only visit vertices lower
in degree order, so each row costs the minimum of its set's size and its item's frequency. This
avoids quadratic work for very popular items and very large sets, such as crawler histories.

All pairs of sets that share two popular items still belong in the result. The most frequent items
are therefore *masked*: each is encoded as one bit of a per-set bitmask. Pairs that share only
masked items are generated from the bitmasks after the last shuffle, so their rows are never
shuffled, sorted or grouped.

The input has one row per set and item: `(id, size, asks, offered, item, holders)`. `size` and
`holders` are the set and item degrees. `join_on_item` matches two sets only if one is a query
(`asks`) and the other is a candidate (`offered`).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.plans.joins import (
    explode_salts,
    skew_safe_join,
    hash_salt,
    salted_join,
    num_salts,
    repartition_fixed,
)
from shelfwise.plans.lineage import materialize
from shelfwise.plans.ranking import top_n_per_group

NUM_MASKED_ITEMS = 63
# Target number of input rows per cycle-counting task.
CELLS_PER_TASK = 100_000

SET_COLUMNS = ["id", "size", "asks", "offered", "mask"]
_ITEM_COLUMNS = ["item", "second"]
_TILE_KEYS = ["couple", "row", "column"]


def overlapping_pairs(sets: DataFrame) -> DataFrame:
    """Return `(id, other, similarity)` for `(id, item)` sets sharing 2+ items, lower id first."""
    items = (
        sets.groupBy("item").agg(F.count("*").alias("holders")).filter("holders > 1")
    )
    # Numeric surrogate keys are cheaper to sort than the original item ids.
    items = materialize(items.withColumn("code", F.monotonically_increasing_id()))
    masked_items = top_n_per_group(
        items, [], [F.desc("holders"), "item"], NUM_MASKED_ITEMS
    )
    item_bits = F.broadcast(
        masked_items.selectExpr("item", "shiftleft(1L, rank - 1) AS bit")
    )
    sets = sets.join(item_bits, "item", "left").fillna(0, ["bit"])
    agg_exprs = F.count("*").alias("size"), F.bit_or("bit").alias("mask")
    masks = materialize(sets.groupBy("id").agg(*agg_exprs))
    cells = sets.join(items, "item").join(masks, "id")
    cells = cells.withColumns(
        {"asks": F.lit(True), "offered": F.lit(True), "item": F.col("code")}
    )
    cycle_overlaps = materialize(
        _overlaps_from_cycles(
            materialize(repartition_fixed(cells.drop("code"), "id", "item"))
        )
    )
    return cycle_overlaps.drop("common").union(
        _overlaps_from_masks(masks, cycle_overlaps)
    )


def _overlaps_from_cycles(cells: DataFrame) -> DataFrame:
    """Return one `(id, other, common, similarity)` per set pair on a cycle with an unmasked item.

    Sets that share s items lie on s(s - 1)/2 cycles, so s can be derived from the cycle count.
    Cycles with two masked items are counted from `common`, the intersection of the sets' bitmasks.
    """

    def choose_two_sql(count_expr: str) -> str:
        return f"{count_expr} * ({count_expr} - 1) div 2"

    num_tasks = cells.count() // CELLS_PER_TASK + 1
    pair_exprs = (
        "least(id, other) AS id",
        "greatest(id, other) AS other",
        "mask & other_mask AS common",
    )
    paths_and_cycles = (
        _paths_from_sets(cells)
        .selectExpr(*pair_exprs, "bit != 0 AS masked_path")
        .union(_cycles_from_items(cells, num_tasks).selectExpr(*pair_exprs, "NULL"))
    )
    path_cycle_count = f"{choose_two_sql('count(masked_path)')} - {choose_two_sql('count_if(masked_path)')}"
    cycle_count = f"traced + {choose_two_sql('bit_count(common)')}"
    overlap_size = f"cast(rint((1 + sqrt(1 + 8D * ({cycle_count}))) / 2) AS long)"
    return (
        repartition_fixed(paths_and_cycles, "id", "other", tasks=num_tasks)
        .groupBy("id", "other", "common")
        .agg(F.expr(f"count_if(masked_path IS NULL) + {path_cycle_count} AS traced"))
        .filter("traced > 0")
        .selectExpr("id", "other", "common", f"{overlap_size} AS similarity")
    )


def _overlaps_from_masks(masks: DataFrame, cycle_overlaps: DataFrame) -> DataFrame:
    """Return `(id, other, similarity)` for set pairs that share at least two masked items.

    Pairs already in `cycle_overlaps` are excluded. Each pair is joined in a tile keyed by its two
    lowest common bits (`couple`).
    """
    all_bits = (
        f"transform(sequence(0, {NUM_MASKED_ITEMS - 1}), place -> shiftleft(1L, place))"
    )
    bit_pairs = (
        masks.filter("bit_count(mask) > 1")
        .selectExpr(
            "id", "mask", f"filter({all_bits}, bit -> (mask & bit) != 0) AS bits"
        )
        .selectExpr("*", "posexplode(bits) AS (nth, higher)")
        .selectExpr("id", "mask", "higher", "explode(slice(bits, 1, nth)) AS lower")
        .selectExpr("id", "mask", "lower + higher AS couple")
    )
    salt_lookup = bit_pairs.groupBy("couple").agg(
        num_salts(F.count("*")).alias("parts")
    )
    salt_lookup = F.broadcast(materialize(salt_lookup))
    salt_count = F.col("parts")
    tiled = bit_pairs.join(salt_lookup, "couple").withColumn(
        "row", hash_salt(salt_count, "id")
    )
    tiled = tiled.withColumn("column", explode_salts(salt_count)).select(
        "id", "mask", *_TILE_KEYS
    )
    exclusions = (
        cycle_overlaps.withColumn("couple", _lowest_two_bits(F.col("common")))
        .join(salt_lookup, "couple")
        .groupBy("id", "couple", hash_salt(salt_count, "other").alias("column"))
        .agg(F.collect_list("other").alias("skipped"))
    )
    queries = repartition_fixed(
        tiled.join(exclusions, ["id", "couple", "column"], "left"), *_TILE_KEYS
    )
    candidates = repartition_fixed(
        tiled.toDF("other", "other_mask", "couple", "column", "row"), *_TILE_KEYS
    )
    common_bits = F.expr("mask & other_mask")
    return (
        queries.join(candidates.hint("merge"), _TILE_KEYS)
        .filter(
            F.expr("id < other") & (_lowest_two_bits(common_bits) == F.col("couple"))
        )
        .filter("skipped IS NULL OR NOT array_contains(skipped, other)")
        .select(
            "id", "other", F.bit_count(common_bits).cast("long").alias("similarity")
        )
    )


def _lowest_two_bits(bits: Column) -> Column:
    higher_bits = bits.bitwiseAND(bits - 1)
    return bits - higher_bits.bitwiseAND(higher_bits - 1)


def join_on_item(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join on `item`, matching query sets (`asks`) to candidates (`offered`) in both directions."""
    forward, backward = (
        salted_join(
            left.filter(left_flag),
            _with_other_prefix(right.filter(right_flag)),
            "item",
            "holders",
            "other",
        )
        for left_flag, right_flag in (("asks", "offered"), ("offered", "asks"))
    )
    return forward.union(backward.filter("NOT (asks AND other_offered)"))


def _paths_from_sets(cells: DataFrame) -> DataFrame:
    """Return set-item-set paths that start at their highest-degree vertex.

    Two paths with the same endpoints form a cycle.
    """
    paths = join_on_item(cells.filter("holders <= size"), cells.drop("bit"))
    return paths.filter(_precedes_by_degree("other_size", "other", than=("size", "id")))


def _cycles_from_items(cells: DataFrame, num_tasks: int) -> DataFrame:
    """Return one row per cycle whose highest-degree vertex is an item.

    Each row holds two sets that share that item and a second one. Cycles with two masked items are
    excluded.
    """
    second_items = cells.selectExpr(
        "id", "size", "item AS second", "holders AS second_holders", "bit AS second_bit"
    )
    paths = salted_join(
        cells.filter("holders > size"), second_items, "id", "size", "second"
    )
    paths = paths.filter("bit = 0 OR second_bit = 0")
    paths = paths.filter(
        _precedes_by_degree("second_holders", "second", than=("holders", "item"))
    )
    tiled = _assign_tiles(paths, num_tasks)
    other_tiled = _with_other_prefix(tiled).withColumnRenamed("side", "other_side")
    # Using a sum keeps this predicate out of the join key, so both sides reuse one shuffle.
    is_opposite_side = F.col("side") + F.col("other_side") == 0
    cycles = tiled.join(
        other_tiled.hint("merge"), ["tile", *_ITEM_COLUMNS, "low", "high"]
    )
    return cycles.filter(is_opposite_side & F.expr("id < other"))


def _assign_tiles(paths: DataFrame, num_tasks: int) -> DataFrame:
    """Salt each item pair's sets into buckets and replicate them to one tile per bucket pair.

    A tile's two buckets have opposite `side` values; a bucket paired with itself has side 0. `tile`
    is a hash of the remaining key columns, so most sort comparisons need only one number.
    """
    skewed_pairs = (
        paths.filter(num_salts(F.col("second_holders")) > 1)
        .groupBy(*_ITEM_COLUMNS)
        .agg(num_salts(F.count("*")).alias("parts"))
        .filter("parts > 1")
    )
    salt_count = F.coalesce("parts", F.lit(1))
    tiled = (
        paths.join(materialize(skewed_pairs), _ITEM_COLUMNS, "left")
        .withColumn("part", hash_salt(salt_count, "id"))
        .withColumn("met", explode_salts(salt_count))
        .withColumns({"low": F.least("part", "met"), "high": F.greatest("part", "met")})
        .selectExpr("id", "mask", *_ITEM_COLUMNS, "low", "high", "met - part AS side")
        .withColumn("tile", F.xxhash64(*_ITEM_COLUMNS, "low", "high"))
    )
    return repartition_fixed(
        tiled, "tile", *_ITEM_COLUMNS, "low", "high", tasks=num_tasks
    )


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"other_{name}" for name in SET_COLUMNS} | {"id": "other"}
    )


def _precedes_by_degree(degree_col: str, id_col: str, than: tuple[str, str]) -> Column:
    """Compare two sets or two items by degree, breaking ties by id."""
    other_degree_col, other_id_col = than
    return F.expr(
        f"if({degree_col} = {other_degree_col}, {id_col} < {other_id_col}, {degree_col} < {other_degree_col})"
    )
