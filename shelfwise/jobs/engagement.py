"""Jobs that measure user engagement with articles and recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import experiments, sessions
from shelfwise.operators.requests import check_requests
from shelfwise.operators.updates import merged_log
from shelfwise.plans.joins import split_by_bloom_filter
from shelfwise.plans.lineage import materialize, temporary_steps
from shelfwise.sources.store import Store
from shelfwise.sources.tables import read_log, read_table
from shelfwise.streaming.serving import StoredLists


def read_sessions(
    spark: SparkSession, data_dir: str, users: DataFrame | None = None
) -> DataFrame:
    """Sessionize the merged views from the log and the feed.

    If `users` is given, views are prefiltered with a Bloom filter, so other users may remain.
    """
    feed = read_table(spark, data_dir, "view_feed")
    views = merged_log(read_log(spark, data_dir), feed.drop("email", "title"))
    return sessions.sessionize(
        split_by_bloom_filter(views, users, ["user_id"])[0] if users else views
    )


def article_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sessions, entries, exits, median dwell time and mean downstream reads per article."""
    return sessions.article_engagement(read_sessions(spark, data_dir))


def ab_test_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay logged requests as an A/B test of popular vs. collaborative recommendations.

    Returns the metrics of both arms and their differences, with standard errors.
    """
    store = Store(spark, output_dir)
    requests = read_table(spark, data_dir, "user_requests")
    with temporary_steps(spark):
        valid_requests, _ = check_requests(
            requests.dropna(subset=["user_id", "requested_at"])
        )
        assignments = materialize(valid_requests.withColumn("arm", experiments.arm()))
        store.table("user_arms").replace(
            assignments.select("user_id", "arm").distinct()
        )

        control, treatment = (
            assignments.filter(F.col("arm") == arm) for arm in experiments.ARMS
        )
        stored_lists = StoredLists(Store(spark, store.path("tested_lists")))
        stored_lists.refresh(read_log(spark, data_dir), users=treatment)
        recs = stored_lists.popular(control).union(stored_lists.answer(treatment))
        feed = read_table(spark, data_dir, "view_feed")
        clicks = materialize(experiments.first_clicks(recs, feed))
        # A click's dwell time and downstream reads depend only on the same user's views.
        clicking_users = materialize(
            feed.join(clicks, "seq", "left_semi").select("user_id")
        )
        views = read_sessions(spark, data_dir, clicking_users)
        outcomes = experiments.request_outcomes(assignments, clicks, views)
        return experiments.compare_arms(store.table("test_outcomes").replace(outcomes))
