"""Jobs that profile the view log."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import profiling, sketches
from shelfwise.sources.tables import read_log, read_table


def log_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the raw log: its shape, column names and first ten rows."""
    return profiling.preview(read_table(spark, data_dir, "interactions"))


def eda_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the log's size, user activity and most viewed article in one row."""
    platform_articles_df = read_table(spark, data_dir, "platform_articles")
    return profiling.summary(read_log(spark, data_dir), platform_articles_df)


def approx_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts and activity quantiles with sketches to profile large logs fast."""
    return sketches.approximate_summary(read_log(spark, data_dir))


def user_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and distinct articles per user."""
    return profiling.user_views(read_log(spark, data_dir))


def user_view_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of views per user to show how sparse user histories are."""
    return profiling.activity_histogram(read_log(spark, data_dir))


def catalog_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the editorial article list with the articles in the log."""
    platform_articles_df = read_table(spark, data_dir, "platform_articles")
    return profiling.reconcile_articles(read_log(spark, data_dir), platform_articles_df)
