"""Streaming jobs that process all available data and return their output table.

When rerun with the same `output_dir`, a job resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.exports import ExportLog
from shelfwise.sources.store import Store
from shelfwise.sources.tables import read_log, stream_email_feed, stream_table
from shelfwise.streaming import addresses, serving, views
from shelfwise.streaming.exports import ingest_exports
from shelfwise.streaming.sinks import run_available_now


def watch_export_folder(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Append the valid records of newly arrived CSV files to the stored views, exactly once."""
    store = Store(spark, output_dir)
    run_available_now(ingest_exports(folder, store))
    return ExportLog(store).views()


def stream_article_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the feed's articles by views, with the most frequent title of each."""
    store = Store(spark, output_dir)
    run_available_now(
        views.write_article_ranking(stream_table(spark, data_dir, "view_feed"), store)
    )
    return views.read_article_ranking(store)


def stream_trending_articles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the ten most viewed articles per 24-hour window, sliding every six hours."""
    store = Store(spark, output_dir)
    run_available_now(
        views.write_trending_articles(stream_table(spark, data_dir, "view_feed"), store)
    )
    return views.trending_articles(store)


def stream_user_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each feed user's view count, distinct article count and most recent article."""
    store = Store(spark, output_dir)
    run_available_now(
        views.write_user_activity(stream_table(spark, data_dir, "view_feed"), store)
    )
    return views.read_user_activity(store)


def stream_new_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the deduplicated pairs that the feed adds to the log's user-article matrix."""
    store = Store(spark, output_dir)
    feed_df = stream_table(spark, data_dir, "view_feed")
    run_available_now(views.write_matrix(feed_df, read_log(spark, data_dir), store))
    return views.read_new_cells(store)


def stream_email_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add a stable surrogate key per email address to the views of a feed without user ids."""
    store = Store(spark, output_dir)
    feed_df = stream_email_feed(spark, data_dir)
    run_available_now(
        addresses.write_keyed_views(feed_df, read_log(spark, data_dir), store)
    )
    return addresses.keyed_views(store)


def stream_serve_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve precomputed recommendations, falling back to popular articles for unknown users."""
    store = Store(spark, output_dir)
    requests_df = stream_table(spark, data_dir, "user_requests")
    run_available_now(
        serving.serve_requests(requests_df, _load_stored_lists(store, data_dir), store)
    )
    return serving.answers(store)


def stream_request_hits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the user's views in the hour after each request and whether any was recommended."""
    store = Store(spark, output_dir)
    requests_df = stream_table(spark, data_dir, "user_requests")
    feed_df = stream_table(spark, data_dir, "view_feed")
    run_available_now(
        serving.track_hits(
            requests_df, feed_df, _load_stored_lists(store, data_dir), store
        )
    )
    return serving.request_outcomes(store)


def _load_stored_lists(store: Store, data_dir: str) -> serving.StoredLists:
    stored_lists = serving.StoredLists(store)
    if not stored_lists.exists():
        stored_lists.refresh(read_log(store.spark, data_dir))
    return stored_lists
