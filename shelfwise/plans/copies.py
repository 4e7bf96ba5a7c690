"""Nearest-neighbour search that deduplicates its inputs to avoid repeated work."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.plans.joins import join_prefix, split_by_bloom_filter, repartition_fixed
from shelfwise.plans.lineage import materialize, materialize_all
from shelfwise.plans.ranking import top_n_per_group

Search = Callable[[DataFrame, DataFrame], DataFrame]


def search_once_per_value(
    queries: DataFrame,
    targets: DataFrame,
    value_cols: Sequence[str],
    max_depth: int,
    search: Search,
    mostly_distinct: bool = False,
) -> DataFrame:
    """Return each query's top `depth` targets, excluding itself, as `(id, rank, other, score)`.

    Queries are `(id, depth)` and targets are `(other)`, both with `value_cols`. `search` receives
    one query per distinct value, and only as many targets per value as can appear in a result. It
    returns the same four columns but may include self-matches.

    With `mostly_distinct`, only rows with a duplicate hash are shuffled and compared. Values must
    then be non-null, and both inputs are scanned several times.
    """
    # Values are arrays. Sorting by their hash first avoids most array comparisons.
    queries, targets = (
        df.withColumn("_hash", F.xxhash64(*value_cols)) for df in (queries, targets)
    )
    value_cols, search_depth = ["_hash", *value_cols], F.col("depth").cast("long") + 1
    singleton_queries = queries.limit(0)
    singleton_targets = targets.limit(0)
    if mostly_distinct:
        query_counts, target_counts = (
            df.groupBy("_hash").count() for df in (queries, targets)
        )
        duplicate_hashes = materialize(
            query_counts.union(target_counts).filter("count > 1")
        )
        queries, singleton_queries = split_by_bloom_filter(
            queries, duplicate_hashes, ["_hash"]
        )
        targets, singleton_targets = split_by_bloom_filter(
            targets, duplicate_hashes, ["_hash"]
        )
    deduped = queries.groupBy(*value_cols).agg(
        F.min("id").alias("id"),
        F.max(search_depth).alias("depth"),
        F.lit(False).alias("_lone"),
    )
    deduped = deduped.union(
        singleton_queries.select(*value_cols, "id", search_depth, F.lit(True))
    )
    candidates = top_n_per_group(targets, value_cols, ["other"], max_depth + 1).drop(
        "rank"
    )
    candidates = candidates.unionByName(singleton_targets).drop("_hash")
    deduped, candidates = materialize_all(deduped, candidates)
    matches = search(deduped.drop("_hash", "_lone"), candidates).selectExpr(
        "id AS stand_in", "rank AS place", "other", "score"
    )

    requests = queries.join(
        deduped.filter("NOT _lone").selectExpr(*value_cols, "id AS stand_in"),
        value_cols,
    )
    requests = requests.unionByName(
        singleton_queries.withColumn("stand_in", F.col("id"))
    )
    neighbours = join_prefix(
        requests.drop(*value_cols), matches, ["stand_in"], search_depth, "place"
    )
    rank = F.row_number().over(Window.partitionBy("id").orderBy("place"))
    ranked = repartition_fixed(neighbours.filter("id != other"), "id").withColumn(
        "rank", rank
    )
    return ranked.filter("rank <= depth").select("id", "rank", "other", "score")
