"""Collaborative filtering on each user's point-in-time reading history.

Each distinct history is added to the stored matrix as a temporary, query-only user (`guest`). It is
matched against stored users but is never a neighbour candidate, so requests remain independent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators import collaborative
from shelfwise.operators.matrix import PAIR_COLUMNS, pair_counts
from shelfwise.plans.joins import join_prefix, skew_safe_join, split_by_bloom_filter
from shelfwise.plans.lineage import materialize
from shelfwise.plans.ranking import running_totals


def answer_requests(
    cells: DataFrame, view_counts: DataFrame, feed: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return `(request_id, rank, article_id, source, history_size)` for valid requests.

    `cells` and `view_counts` are a log's `indexed_cells` and `article_views`. A history combines
    the user's cells with their views in `feed` strictly before `requested_at`. Requests with no
    history fall back to the most viewed articles.
    """
    user_cells, _ = split_by_bloom_filter(cells, requests, ["user_id"])
    timeline = materialize(_timeline(user_cells, feed, requests))
    request_events = timeline.filter("request_id IS NOT NULL")
    histories = request_events.select("user_id", "added").distinct()
    query_users = materialize(
        histories.withColumn("guest", -1 - F.monotonically_increasing_id())
    )

    new_views = timeline.filter("request_id IS NULL").selectExpr(
        *PAIR_COLUMNS, "added AS rank"
    )
    query_pairs = join_prefix(
        query_users, new_views, ["user_id"], F.col("added")
    ).select("guest", "article_id")
    query_pairs = materialize(
        query_pairs.union(
            query_users.join(user_cells, "user_id").select(query_pairs.columns)
        ).toDF(*PAIR_COLUMNS)
    )
    pairs = query_pairs.union(cells.select("user_index", "article_id"))

    same_history = F.expr("a.user_id <=> g.user_id AND a.added = g.added")
    mapped_requests = request_events.alias("a").join(
        query_users.alias("g"), same_history
    )
    mapped_requests = mapped_requests.selectExpr(
        "request_id", "guest AS user_id", "top_n"
    )
    history_sizes = pair_counts(query_pairs, "user_id", "history_size")
    enriched_requests = skew_safe_join(
        mapped_requests, history_sizes, "user_id", "left"
    ).fillna({"history_size": 0})
    recs = collaborative.answer_requests(
        pairs, view_counts, enriched_requests, guest=F.col("id") < 0
    )
    return recs.select("request_id", "rank", "article_id", "source", "history_size")


def _timeline(cells: DataFrame, feed: DataFrame, requests: DataFrame) -> DataFrame:
    """Union requests with their users' first views of new articles.

    `added` is the running count of those views per user.
    """
    requesting_users = requests.select("user_id").distinct()
    first_views = (
        skew_safe_join(
            feed.select(*PAIR_COLUMNS, "viewed_at").dropna(),
            requesting_users,
            "user_id",
        )
        .groupBy(*PAIR_COLUMNS)
        .agg(F.min("viewed_at").alias("at"))
        .join(cells, PAIR_COLUMNS, "left_anti")
    )
    request_events = requests.selectExpr(
        "request_id", "user_id", "top_n", "requested_at AS at"
    )
    # Nulls sort first, so a request precedes views with the same timestamp, and a request with a
    # null timestamp precedes all views.
    return running_totals(
        request_events.unionByName(first_views, allowMissingColumns=True),
        ["user_id"],
        ["at", "article_id", "request_id"],
        added=F.col("article_id").isNotNull().cast("int"),
    )
