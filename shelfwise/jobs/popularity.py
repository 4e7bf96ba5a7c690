"""Jobs that compute article popularity and resolve titles."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import catalog, cold_start, popularity, sketches
from shelfwise.operators.matrix import PAIR_COLUMNS, new_users
from shelfwise.sources.store import Store
from shelfwise.sources.tables import read_log, read_table


def top_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed articles with their titles, as the baseline recommendation."""
    return popularity.top_articles(read_log(spark, data_dir))


def article_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's view count, reader count, rank and cumulative share of views."""
    return popularity.popularity_table(read_log(spark, data_dir))


def approx_top_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters without grouping the log: all above 0.2% of views, none below 0.1%."""
    return sketches.heavy_hitter_articles(read_log(spark, data_dir))


def approx_article_readers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate readers per article from stored sketches, before and after merging the feed."""
    store = Store(spark, output_dir)
    log_df = read_log(spark, data_dir).select(*PAIR_COLUMNS)
    sketch_table = store.table("reader_sketches")
    store.build_once(
        "sketches",
        [log_df],
        lambda: sketch_table.replace(sketches.reader_sketches(log_df)),
    )
    return readers_with_feed(store, read_table(spark, data_dir, "view_feed"))


def readers_with_feed(store: Store, feed_df: DataFrame) -> DataFrame:
    """Merge a feed with the sketches stored by `approx_article_readers` without reading the log."""
    sketches_df = store.table("reader_sketches").read()
    return sketches.merge_reader_sketches(
        sketches_df, sketches.reader_sketches(feed_df)
    )


def modal_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's most frequent title and its number of title variants."""
    return catalog.modal_titles(read_log(spark, data_dir))


def article_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store the catalog of titled articles used by the content jobs."""
    catalog_df = catalog.article_catalog(read_log(spark, data_dir))
    return Store(spark, output_dir).table("article_catalog").replace(catalog_df)


def article_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the title of each reading list entry, in display order."""
    reading_lists_df = read_table(spark, data_dir, "reading_lists")
    return catalog.explode_lists_with_titles(
        reading_lists_df, read_log(spark, data_dir)
    )


def new_user_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the ten most viewed articles to each feed user with no history in the log."""
    log_df = read_log(spark, data_dir)
    new_users_df = new_users(read_table(spark, data_dir, "view_feed"), log_df)
    recs_df = popularity.assign_global_list(
        new_users_df, popularity.top_articles(log_df)
    )
    return recs_df.select("user_id", "rank", "article_id", "title")


def cold_start_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each day's feed involves cold-start users or articles."""
    feed_df = read_table(spark, data_dir, "view_feed")
    views_df = feed_df.select("seq", "user_id", "article_id", "viewed_at").distinct()
    return cold_start.daily_coverage(views_df, read_log(spark, data_dir))


def popularity_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the weekly hit rate of the point-in-time top ten articles on new users."""
    return cold_start.backtest_popular_list(read_log(spark, data_dir))
