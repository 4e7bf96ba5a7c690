"""Rankings and running totals that avoid shuffling a whole group into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.plans.joins import shuffle_partitions
from shelfwise.plans.lineage import materialize

Order = Sequence[Column | str]

# Up to this rank, Spark limits each group on the map side, before the shuffle.
MAP_SIDE_LIMIT = 1000
# Up to this size, a global top N is merged from one small heap per partition.
HEAP_LIMIT = 10_000


def require_positive(**sizes: int) -> None:
    """Raise `ValueError`, naming the argument, if any size is below 1."""
    for name, size in sizes.items():
        if size < 1:
            raise ValueError(f"{name} must be at least 1, not {size}")


def max_size(rows: DataFrame, size_col: Column | str) -> int:
    """Return the maximum of `size_col`, with a lower bound of 1."""
    return max(rows.agg(F.max(size_col)).first()[0] or 1, 1)


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Order, n: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top `n` rows per group, or overall if `keys` is empty, ranked from 1."""
    require_positive(n=n)
    if n > (MAP_SIDE_LIMIT if keys else HEAP_LIMIT):
        top_rows = with_row_number(rows, keys, order, rank_col).filter(
            F.col(rank_col) <= n
        )
        return top_rows.withColumn(rank_col, F.col(rank_col).cast("int"))
    if not keys:
        rows = rows.orderBy(*order).limit(n)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Order, name: str
) -> DataFrame:
    """Add a column `name` with the 1-based row number within each group."""
    return running_totals(rows, keys, order, **{name: F.lit(1)})


def running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    tasks: int = 1,
    **amounts: Column | str,
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each named amount.

    Rows are range-partitioned evenly and summed within each partition. A group that spans
    partitions then adds its totals from the earlier ones. Only a partition's last group can
    continue into the next, so there is at most one carry-over row per partition. Pass a higher
    `tasks` if the data needs more partitions than the session uses.
    """
    partition_args = [tasks] if tasks > shuffle_partitions(rows) else []
    partitioned = materialize(
        rows.repartitionByRange(*partition_args, *keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    ).withColumn("_group", F.struct(F.lit(0).alias("_all"), *keys))

    totals = partitioned.groupBy("_slice", "_group").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    last_groups = top_n_per_group(totals, ["_slice"], [F.desc("_group")], 1, "_last")
    carry_window = Window.partitionBy("_group").orderBy("_slice")
    carry_totals = last_groups.select(
        "_group",
        F.lead("_slice").over(Window.orderBy("_slice")).alias("_next"),
        *(F.sum(name).over(carry_window).alias(f"_carry_{name}") for name in amounts),
    ).withColumnRenamed("_next", "_slice")

    local_window = (
        Window.partitionBy("_slice", *keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    repartitioned = partitioned.repartitionById(
        max(shuffle_partitions(rows), tasks), "_slice"
    )
    return repartitioned.join(
        F.broadcast(carry_totals), ["_slice", "_group"], "left"
    ).select(
        *rows.columns,
        *(
            (
                F.sum(amount).over(local_window)
                + F.coalesce(f"_carry_{name}", F.lit(0))
            ).alias(name)
            for name, amount in amounts.items()
        ),
    )
