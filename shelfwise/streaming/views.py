"""Tables maintained incrementally from the stream of view events.

Each `write_*` function returns a writer for the caller to trigger, and the function after it reads
the result. No watermark is set because late views must always be counted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfwise.functions.ordering import order_by_views_desc
from shelfwise.functions.text import placeholder_title
from shelfwise.operators.matrix import PAIR_COLUMNS, distinct_pairs
from shelfwise.operators.popularity import LIST_SIZE
from shelfwise.plans.ranking import top_n_per_group, with_row_number
from shelfwise.sources.store import Store
from shelfwise.streaming.sinks import batch_writer

PAIR_SCHEMA = "user_id bigint, article_id string"
POPULARITY_SCHEMA = "article_id string, views bigint, title_views bigint, title_seq bigint, title string"
TRENDING_SCHEMA = (
    "window_start timestamp_ntz, rank int, article_id string, views bigint"
)


def write_article_ranking(feed: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert each article's view count and most frequent title as views arrive.

    Streaming state holds counts per article and per (article, title). A title's priority never
    decreases, so the top title is either the stored one or one whose count just changed.
    """
    table = store.table("article_popularity")

    def upsert_batch(updates: DataFrame, _: int) -> None:
        priority = F.when(
            F.col("title").isNotNull(), F.struct("title_views", -F.col("title_seq"))
        )
        top_title = F.max_by(
            F.struct("title_views", "title_seq", "title"), priority
        ).alias("winner")
        combined = table.read(POPULARITY_SCHEMA).unionByName(updates)
        merged = combined.groupBy("article_id").agg(
            F.max("views").alias("views"), top_title
        )
        table.replace(merged.select("article_id", "views", "winner.*"))

    view_counts = (
        _deduplicate_views(feed.filter("article_id IS NOT NULL"), "article_id", "title")
        .withColumn("title", F.expr("explode(array_distinct(array(title, NULL)))"))
        .groupBy("article_id", "title")
        .agg(F.count("*").alias("views"), F.min("seq").alias("title_seq"))
        .withColumn("title_views", F.col("views"))
    )
    return batch_writer(
        view_counts, store, "article_popularity", upsert_batch, "update"
    )


def read_article_ranking(store: Store) -> DataFrame:
    """`(article_id, title, views, rank)`. One view can shift many ranks, so they are not stored."""
    articles = store.table("article_popularity").read(POPULARITY_SCHEMA)
    title = F.coalesce("title", placeholder_title()).alias("title")
    return with_row_number(
        articles.select("article_id", title, "views"), [], order_by_views_desc(), "rank"
    )


def write_trending_articles(
    feed: DataFrame,
    store: Store,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
    n: int = LIST_SIZE,
) -> DataStreamWriter:
    """Upsert the `n` most viewed articles per sliding window. Late views update past windows.

    Counts never decrease, so only a window's stored top `n` and its updated rows need re-ranking.
    """
    table = store.table("trending_articles")
    merge_keys = ["window_start", "article_id"]

    def upsert_batch(updates: DataFrame, _: int) -> None:
        existing = table.read(TRENDING_SCHEMA)
        combined = existing.select(updates.columns).union(updates)
        merged = combined.groupBy(merge_keys).agg(F.max("views").alias("views"))
        table.replace(
            top_n_per_group(merged, merge_keys[:1], order_by_views_desc(), n).select(
                existing.columns
            )
        )

    valid_views = feed.filter("article_id IS NOT NULL AND viewed_at IS NOT NULL")
    view_counts = (
        _deduplicate_views(valid_views, "article_id", "viewed_at")
        .groupBy(F.window("viewed_at", window_duration, slide_duration), "article_id")
        .count()
        .selectExpr("window.start AS window_start", "article_id", "count AS views")
    )
    return batch_writer(view_counts, store, "trending_articles", upsert_batch, "update")


def trending_articles(store: Store) -> DataFrame:
    """Read the top articles per window as `(window_start, rank, article_id, views)`."""
    return store.table("trending_articles").read(TRENDING_SCHEMA)


def write_user_activity(feed: DataFrame, store: Store) -> DataStreamWriter:
    """Append an updated profile for each user with new views.

    Profiles are held in streaming state, so a batch processes only its users and reads no table.
    """
    valid_views = feed.filter("user_id IS NOT NULL")
    events = _deduplicate_views(valid_views, *PAIR_COLUMNS, "viewed_at").unionByName(
        distinct_pairs(valid_views), allowMissingColumns=True
    )
    has_article_and_time = F.expr("article_id IS NOT NULL AND viewed_at IS NOT NULL")
    latest_view = F.max(
        F.when(has_article_and_time, F.struct("viewed_at", "seq", "article_id"))
    )
    profiles = events.groupBy("user_id").agg(
        F.count("seq").alias("views"),
        F.count_if(F.col("seq").isNull()).alias("articles"),
        latest_view["article_id"].alias("last_article_id"),
        latest_view["viewed_at"].alias("last_viewed_at"),
    )

    def append_batch(updates: DataFrame, _: int) -> None:
        store.journal("user_profiles").append(updates)

    return batch_writer(profiles, store, "user_profiles", append_batch, "update")


def read_user_activity(store: Store, user_type: str = "bigint") -> DataFrame:
    """Read the latest profiles as `(user_id, views, articles, last_article_id, last_viewed_at)`."""
    profiles = store.journal("user_profiles").read(
        f"user_id {user_type}, views bigint, articles bigint, "
        "last_article_id string, last_viewed_at timestamp_ntz"
    )
    return top_n_per_group(profiles, ["user_id"], [F.desc("views")], 1).drop("rank")


def write_matrix(
    feed: DataFrame, interactions: DataFrame, store: Store
) -> DataStreamWriter:
    """Load the initial user-article pairs once, then append new distinct pairs from the feed."""
    initial = store.table("matrix_initial_cells")
    if not initial.exists():
        initial.replace(distinct_pairs(interactions))

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Semi join the matrix to the batch first to keep the large table out of the anti join.
        existing = initial.read().join(batch_df, PAIR_COLUMNS, "left_semi")
        store.table("matrix_new_cells").append(
            batch_df.join(existing, PAIR_COLUMNS, "left_anti"), batch_id
        )

    return batch_writer(distinct_pairs(feed), store, "matrix", append_batch)


def read_new_cells(store: Store) -> DataFrame:
    """Read the user-article pairs that the feed has added to the matrix."""
    return store.table("matrix_new_cells").read(PAIR_SCHEMA)


def matrix(store: Store) -> DataFrame:
    """Read all user-article pairs in the stored matrix."""
    initial = store.table("matrix_initial_cells").read(PAIR_SCHEMA)
    return initial.unionByName(store.table("matrix_new_cells").read(initial.schema))


def _deduplicate_views(feed: DataFrame, *columns: str) -> DataFrame:
    return feed.select("seq", *columns).dropDuplicates(["seq"])
