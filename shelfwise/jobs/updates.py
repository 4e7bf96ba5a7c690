"""Jobs that apply the feed to stored tables. Each can be rerun on the same `output_dir`."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import collaborative, updates
from shelfwise.operators.matrix import PAIR_COLUMNS
from shelfwise.operators.popularity import article_views
from shelfwise.plans.concurrency import run_concurrently
from shelfwise.plans.lineage import frees_steps, materialize
from shelfwise.sources.store import Store
from shelfwise.sources.tables import read_log, read_table


@frees_steps
def merge_feed_into_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the stored log. The `outcome` column marks which rows changed."""
    log_table = Store(spark, output_dir).table("log")
    if not log_table.exists():
        log_table.replace(
            read_log(spark, data_dir).selectExpr("*", "'unchanged' AS outcome")
        )
    feed_df = read_table(spark, data_dir, "view_feed")
    return log_table.upsert(
        materialize(updates.log_changes(log_table.read(), feed_df)), ["seq"]
    )


@frees_steps
def upsert_article_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the view count, reader count and title of each article affected by the feed."""
    log_df = read_log(spark, data_dir)
    stats_table = Store(spark, output_dir).table("article_stats")
    if not stats_table.exists():
        stats_table.replace(updates.article_stats(log_df))
    feed_df = read_table(spark, data_dir, "view_feed")
    stats_table.upsert(
        materialize(updates.refreshed_article_stats(log_df, feed_df)), ["article_id"]
    )
    views_before_df = article_views(log_df).withColumnRenamed("views", "views_before")
    comparison_df = (
        stats_table.read()
        .join(views_before_df, "article_id", "left")
        .fillna(0, ["views_before"])
    )
    return comparison_df.select(
        "article_id", "views_before", "views", "readers", "title"
    )


@frees_steps
def refresh_user_recs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute recommendations with the feed merged in, then publish and apply the changes."""
    store = Store(spark, output_dir)
    log_df = read_log(spark, data_dir)
    recs_table = store.table("user_lists")
    merged_df = updates.merged_log(log_df, read_table(spark, data_dir, "view_feed"))

    def initialize_recs_table() -> None:
        if not recs_table.exists():
            recs_table.replace(
                collaborative.recommend(log_df).select(*PAIR_COLUMNS, "rank")
            )

    _, new_recs_df = run_concurrently(
        spark, initialize_recs_table, lambda: collaborative.recommend(merged_df)
    )
    changes_df = store.table("user_list_changes").replace(
        updates.list_changes(recs_table.read(), new_recs_df)
    )
    updates.apply_list_changes(recs_table, changes_df)
    return changes_df
