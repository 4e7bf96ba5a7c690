"""Tests that a skew-safe join preserves the lookup table's partitioning."""

from pyspark import TaskContext

from shelfwise.plans.joins import skew_safe_join, repartition_fixed
from shelfwise.plans.ranking import top_n_per_group
from tests.support import rows_of


def test_skew_safe_join_does_not_coalesce_lookup_partitions(spark):
    partition_mask = spark.sparkContext.accumulator(0)

    def record_partition(batches):
        context = TaskContext.get()
        partition_mask.add(1 << context.partitionId())
        yield from batches

    lookup = top_n_per_group(
        repartition_fixed(spark.range(200), "id", tasks=9), ["id"], ["id"], 1
    )
    df = skew_safe_join(
        spark.range(200), lookup.mapInArrow(record_partition, lookup.schema), "id"
    )
    assert rows_of(df) == [(i, 1) for i in range(200)]
    assert partition_mask.value == 2**9 - 1
