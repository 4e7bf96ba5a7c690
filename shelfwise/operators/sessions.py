"""Sessionization of article views and per-article engagement metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.times import (
    MICROSECONDS_PER_UNIT,
    to_epoch_micros,
    to_time_bucket,
)
from shelfwise.operators.matrix import PAIR_COLUMNS
from shelfwise.plans.joins import skew_safe_join, repartition_fixed
from shelfwise.plans.lineage import materialize
from shelfwise.plans.ranking import require_positive, running_totals

SESSION_GAP_MINUTES = 30
VIEWS_PER_TASK = 500_000
# Users with more views are treated as crawlers and split across tasks to avoid skew.
MAX_VIEWS_PER_USER = 10_000


def sessionize(log: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Assign a session to each view with a non-null user, article and timestamp.

    A gap longer than `gap_minutes` starts a new `session`, identified by its start time. `opens`
    flags its first view. `dwell` is the seconds until its next view, or null for the last one, and
    `downstream_reads` counts the distinct other articles viewed later in the session.
    """
    require_positive(gap_minutes=gap_minutes)
    views = log.select(
        "seq", *PAIR_COLUMNS, to_epoch_micros("viewed_at").alias("at")
    ).dropna()
    views, gap_micros = (
        materialize(views),
        gap_minutes * MICROSECONDS_PER_UNIT["minute"],
    )
    view_counts = views.groupBy("user_id").count()
    crawlers = materialize(
        view_counts.filter(F.col("count") > MAX_VIEWS_PER_USER).select("user_id")
    )
    tasks = views.count() // VIEWS_PER_TASK + 1
    if crawlers.isEmpty():
        return _sessionize_by_user(views, gap_micros, tasks)
    regular_views, crawler_views = (
        views.join(crawlers, "user_id", how).select(views.columns)
        for how in ("left_anti", "left_semi")
    )
    return _sessionize_by_user(regular_views, gap_micros, tasks).unionByName(
        _sessionize_by_user_day(crawler_views, gap_micros)
    )


def article_engagement(sessions: DataFrame) -> DataFrame:
    """Aggregate `sessionize` output into per-article engagement metrics.

    Reports views, sessions, entries, exits, median dwell time and mean downstream reads.
    """
    sessions = materialize(sessions)
    totals = materialize(
        sessions.groupBy("article_id").agg(
            F.count("*").alias("views"),
            F.count_distinct("user_id", "session").alias("sessions"),
            F.count_if("opens").alias("entries"),
            F.count_if(F.col("dwell").isNull()).alias("exits"),
            F.avg("downstream_reads").alias("mean_downstream_reads"),
        )
    )
    # Spark's built-in median would collect all of a hot article's values in one task.
    dwell_counts = (
        sessions.filter("dwell IS NOT NULL").groupBy("article_id", "dwell").count()
    )
    medians = (
        running_totals(dwell_counts, ["article_id"], ["dwell"], so_far="count")
        .join(totals, "article_id")
        .filter("views - exits BETWEEN 2 * (so_far - count) AND 2 * so_far")
        .groupBy("article_id")
        .agg(F.avg("dwell").alias("median_dwell"))
    )
    columns = [*totals.columns[:-1], "median_dwell", "mean_downstream_reads"]
    return totals.join(medians, "article_id", "left").select(columns)


def _sessionize_by_user(views: DataFrame, gap_micros: int, tasks: int) -> DataFrame:
    """Sessionize in a single shuffle, for users whose views fit in one task."""
    user_window = Window.partitionBy("user_id").orderBy("at", "seq")
    reverse_window = Window.partitionBy("user_id", "session").orderBy(
        F.desc("at"), F.desc("seq")
    )
    reverse_window = reverse_window.rowsBetween(Window.unboundedPreceding, 0)
    is_session_start = F.coalesce(
        F.col("at") - F.lag("at").over(user_window) > gap_micros, F.lit(True)
    )
    time_to_next = F.lead("at").over(user_window) - F.col("at")
    article_window = Window.partitionBy(*PAIR_COLUMNS, "session").orderBy(
        F.desc("at"), F.desc("seq")
    )
    return (
        repartition_fixed(views, "user_id", tasks=tasks)
        .withColumns({"opens": is_session_start, "pause": time_to_next})
        .withColumn(
            "session", F.max(F.when(F.col("opens"), F.col("at"))).over(user_window)
        )
        .withColumn("is_final", (F.rank().over(article_window) == 1).cast("int"))
        .select(
            *views.columns,
            "session",
            "opens",
            F.when(
                F.col("pause") <= gap_micros,
                F.col("pause") / MICROSECONDS_PER_UNIT["second"],
            ).alias("dwell"),
            (F.sum("is_final").over(reverse_window) - 1).alias("downstream_reads"),
        )
    )


def _sessionize_by_user_day(views: DataFrame, gap_micros: int) -> DataFrame:
    """Sessionize without collecting all views of a user or session in one task."""
    views = materialize(_with_sessions(views, gap_micros))
    join_keys = [*PAIR_COLUMNS, "session"]
    sort_key = F.struct("at", "seq")
    with_last_view = skew_safe_join(
        views, views.groupBy(join_keys).agg(F.max(sort_key).alias("final")), join_keys
    )
    # Counting final views from a given view onward counts distinct articles, including its own.
    with_counts = running_totals(
        with_last_view,
        ["user_id", "session"],
        [F.desc("at"), F.desc("seq")],
        articles=(sort_key == F.col("final")).cast("int"),
    )
    return with_counts.select(
        *views.columns, (F.col("articles") - 1).alias("downstream_reads")
    )


def _with_sessions(views: DataFrame, gap_micros: int) -> DataFrame:
    """Assign sessions per user and day, then merge across days using one summary row per day.

    This distributes a crawler's views over one window partition per day.
    """
    user_day_window = Window.partitionBy("user_id", "day").orderBy("at", "seq")
    annotated_views = materialize(
        views.withColumn("day", to_time_bucket("at", "day"))
        .withColumns(
            {
                "before": F.lag("at").over(user_day_window),
                "after": F.lead("at").over(user_day_window),
            }
        )
        .withColumn(
            "session",
            F.max(F.expr(f"if(at - before > {gap_micros}, at, NULL)")).over(
                user_day_window
            ),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    daily_summary = (
        annotated_views.groupBy("user_id", "day")
        .agg(
            F.min("at").alias("first"),
            F.max("at").alias("last"),
            F.max("session").alias("later"),
        )
        .withColumns(
            {
                "eve": F.lag("last").over(user_window),
                "morrow": F.lead("first").over(user_window),
            }
        )
        .withColumn("fresh", F.expr(f"if(first - eve <= {gap_micros}, NULL, first)"))
        .withColumn("begun", F.max(F.greatest("fresh", "later")).over(user_window))
        .withColumn("carried", F.coalesce("fresh", F.lag("begun").over(user_window)))
    )
    time_to_next = F.coalesce("after", "morrow") - F.col("at")
    return annotated_views.join(daily_summary, ["user_id", "day"]).select(
        *views.columns,
        F.coalesce("session", "carried").alias("session"),
        F.expr(f"coalesce(at - coalesce(before, eve) > {gap_micros}, true) AS opens"),
        F.when(
            time_to_next <= gap_micros, time_to_next / MICROSECONDS_PER_UNIT["second"]
        ).alias("dwell"),
    )
