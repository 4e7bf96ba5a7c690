"""Measure cold-start traffic and how well the popularity baseline serves it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.ordering import order_by_views_desc
from shelfwise.operators.popularity import LIST_SIZE
from shelfwise.plans.joins import skew_safe_join
from shelfwise.plans.lineage import materialize
from shelfwise.plans.ranking import top_n_per_group, max_size


def daily_coverage(views: DataFrame, log: DataFrame) -> DataFrame:
    """Count views, users and articles per `view_date`, along with cold-start metrics.

    A user or article is cold if it appears in no user-article pair in `log`.
    """
    interactions = log.filter("user_id IS NOT NULL AND article_id IS NOT NULL")
    flagged_views = views.filter("viewed_at IS NOT NULL")
    for entity in ("user", "article"):
        warm_ids = (
            interactions.select(f"{entity}_id")
            .distinct()
            .withColumn(f"warm_{entity}", F.lit(True))
        )
        flagged_views = skew_safe_join(flagged_views, warm_ids, f"{entity}_id", "left")
    return flagged_views.groupBy(F.to_date("viewed_at").alias("view_date")).agg(
        F.expr("count(*) AS views"),
        F.expr("count(DISTINCT user_id) AS users"),
        F.expr(
            "count(DISTINCT user_id) FILTER (WHERE warm_user IS NULL) AS cold_users"
        ),
        F.expr("count(DISTINCT article_id) AS articles"),
        F.expr(
            "count(DISTINCT article_id) FILTER (WHERE warm_article IS NULL) AS cold_articles"
        ),
        F.expr("count_if(warm_user AND warm_article) / count(*) AS warm_share"),
    )


def backtest_popular_list(log: DataFrame, n: int = LIST_SIZE) -> DataFrame:
    """Compute the weekly hit rate of the popularity baseline for new users.

    A hit is a user who, in their first week, read one of the `n` most viewed articles up to the
    start of that week.
    """
    view_date = F.col("viewed_at").cast("date")
    valid_views = log.filter("article_id IS NOT NULL AND viewed_at IS NOT NULL").select(
        "user_id",
        "article_id",
        F.date_sub(view_date, F.weekday(view_date)).alias("week_start"),
    )
    first_weeks = (
        valid_views.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(F.min("week_start"))
    )
    return (
        valid_views.join(
            first_weeks.toDF("user_id", "week_start"), ["user_id", "week_start"]
        )
        .join(_weekly_lists(valid_views, n), ["week_start", "article_id"], "left")
        .groupBy("week_start", "user_id")
        .agg((F.count("rank") > 0).alias("hit"))
        .groupBy("week_start")
        .agg(F.count("*").alias("new_users"), F.count_if("hit").alias("hits"))
        .withColumn("hit_rate", F.col("hits") / F.col("new_users"))
    )


def _weekly_lists(views: DataFrame, n: int) -> DataFrame:
    """Return each week's top `n` as `(week_start, article_id, rank)`, ranked by all prior views."""
    weekly_counts = materialize(views.groupBy("article_id", "week_start").count())
    calendar = weekly_counts.select("week_start").distinct()
    calendar = materialize(
        calendar.withColumn("week", F.rank().over(Window.orderBy("week_start")))
    )

    # Forward-fill each running total from the next week through the article's next week with views.
    article_window = Window.partitionBy("article_id").orderBy("week")
    cumulative_views = (
        weekly_counts.join(calendar, "week_start")
        .withColumn("views", F.sum("count").over(article_window))
        .withColumn(
            "until", F.lead("week", 1, max_size(calendar, "week")).over(article_window)
        )
        .filter("week < until")
        .selectExpr("article_id", "views", "explode(sequence(week + 1, until)) AS week")
    )
    top_articles = top_n_per_group(cumulative_views, ["week"], order_by_views_desc(), n)
    return top_articles.join(calendar, "week").select(
        "week_start", "article_id", "rank"
    )
