"""Similar users and co-read articles, scored by the raw count of shared articles or readers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.four_cycles import overlapping_pairs
from shelfwise.operators.matrix import known_users
from shelfwise.operators.overlap import OverlapSearch
from shelfwise.operators.popularity import LIST_SIZE
from shelfwise.operators.set_index import SetIndex
from shelfwise.plans.depths import by_depth
from shelfwise.plans.joins import skew_safe_join, split_by_bloom_filter
from shelfwise.plans.lineage import materialize

NEIGHBOR_NAMES = {
    "id": "user_id",
    "other": "neighbor_id",
    "other_size": "num_interactions",
}


def histories_as_sets(pairs: DataFrame) -> DataFrame:
    """Represent each user as a set of articles in `(id, item)` format."""
    return pairs.selectExpr("user_id AS id", "article_id AS item")


def index_histories(pairs: DataFrame, users: DataFrame | None = None) -> SetIndex:
    """Build a neighbour search index for `users`, or for all users by default."""
    return SetIndex(
        histories_as_sets(pairs), users and users.selectExpr("user_id AS id")
    )


def user_overlap(pairs: DataFrame) -> DataFrame:
    """Return `(user_id, neighbor_id, similarity)` for user pairs sharing at least two articles."""
    return overlapping_pairs(histories_as_sets(pairs)).withColumnsRenamed(
        NEIGHBOR_NAMES
    )


def similar_users(
    pairs: DataFrame,
    n: int = LIST_SIZE,
    prefer_active: bool = False,
    users: DataFrame | None = None,
) -> DataFrame:
    """Find the `n` nearest neighbours of each of `users` (default: all), even with zero overlap.

    Returns `(user_id, rank, neighbor_id, similarity, num_interactions)`, where `num_interactions`
    is the neighbour's pair count. Ties are broken by most interactions if `prefer_active` is set,
    then by lowest id.
    """
    queries = users and known_users(users).select("user_id", F.lit(n)).toDF(
        "id", "quota"
    )
    search = OverlapSearch(index_histories(pairs, users), n, queries)
    neighbors = search.nearest(prefer_active)
    if queries:
        neighbors = skew_safe_join(
            search.stand_ins.join(queries, "id", "left_semi"), neighbors, "stand_in"
        )
    else:
        neighbors = _expand_to_duplicates(
            materialize(neighbors), search.stand_ins.filter("id != stand_in")
        )
    columns = ["user_id", "rank", "neighbor_id", "similarity", "num_interactions"]
    return neighbors.withColumnsRenamed(NEIGHBOR_NAMES).select(columns)


def nth_similar_user(pairs: DataFrame, requests: DataFrame) -> DataFrame:
    """Add `neighbor_id` and `similarity` to `(user_id, nth)`, or nulls if no such user exists."""
    index = index_histories(pairs, requests)

    def process_batch(batch: DataFrame, max_rank: int) -> DataFrame:
        queries = batch.selectExpr("user_id AS id", "nth AS quota")
        search = OverlapSearch(index, max_rank, queries)
        mapped_requests = batch.join(
            search.stand_ins.withColumnRenamed("id", "user_id"), "user_id"
        )
        return mapped_requests.join(
            search.nearest().withColumnRenamed("rank", "nth"), ["stand_in", "nth"]
        )

    in_range_requests = requests.filter(F.col("nth") < known_users(pairs).count())
    return requests.join(
        by_depth(in_range_requests, "nth", process_batch), ["user_id", "nth"], "left"
    ).selectExpr("user_id", "nth", "other AS neighbor_id", "similarity")


def co_read_articles(pairs: DataFrame, n: int = LIST_SIZE) -> DataFrame:
    """Return `(article_id, rank, similar_id, shared_readers)`, up to `n` co-reads per article."""
    search = OverlapSearch(
        SetIndex(pairs.selectExpr("article_id AS id", "user_id AS item")), n
    )
    co_read = search.nearest().filter("similarity > 0")
    return skew_safe_join(search.stand_ins, co_read, "stand_in").selectExpr(
        "id AS article_id",
        "rank",
        "other AS similar_id",
        "similarity AS shared_readers",
    )


def _expand_to_duplicates(neighbors: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return each neighbour list for its representative's `id` and for each of its `duplicates`.

    Only lists with duplicates are sorted for the join.
    """
    duplicate_neighbors = duplicates.join(
        split_by_bloom_filter(neighbors, duplicates, ["stand_in"])[0], "stand_in"
    )
    return neighbors.withColumn("id", F.col("stand_in")).unionByName(
        duplicate_neighbors
    )
