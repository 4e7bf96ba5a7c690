"""Popularity-based recommendations. Each log row counts as one view, regardless of user."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.ordering import order_by_views_desc
from shelfwise.operators.catalog import with_titles
from shelfwise.plans.joins import join_prefix
from shelfwise.plans.lineage import materialize
from shelfwise.plans.ranking import (
    MAP_SIDE_LIMIT,
    Order,
    top_n_per_group,
    max_size,
    running_totals,
)

LIST_SIZE = 10


def article_views(log: DataFrame) -> DataFrame:
    """Count views per article, returning `(article_id, views)`."""
    valid_views = log.filter("article_id IS NOT NULL")
    return valid_views.groupBy("article_id").agg(F.count("*").alias("views"))


def views_and_readers(log: DataFrame) -> DataFrame:
    """Return `(article_id, views, readers)`, where `readers` counts distinct non-null users."""
    return (
        log.filter("article_id IS NOT NULL")
        .groupBy("article_id")
        .agg(F.count("*").alias("views"), F.count_distinct("user_id").alias("readers"))
    )


def popularity_table(log: DataFrame) -> DataFrame:
    """Return each article's views, readers, rank and cumulative share of all views."""
    counts = materialize(views_and_readers(log))
    total_views = counts.agg(F.sum("views")).first()[0]
    ranked = running_totals(
        counts, [], order_by_views_desc(), rank=F.lit(1), so_far="views"
    )
    return ranked.select(
        *counts.columns, "rank", (F.col("so_far") / total_views).alias("cum_share")
    )


def top_article_ids(log: DataFrame, n: int = LIST_SIZE) -> DataFrame:
    """Return `(rank, article_id, views)` for the `n` most viewed articles."""
    ranked = top_n_per_group(article_views(log), [], order_by_views_desc(), n)
    return ranked.select("rank", "article_id", "views")


def top_articles(log: DataFrame, n: int = LIST_SIZE) -> DataFrame:
    """Return `top_article_ids` with titles. For small `n`, only those titles are resolved."""
    ranked = top_article_ids(log, n)
    if n <= MAP_SIDE_LIMIT:
        log = log.join(
            F.broadcast(ranked.select("article_id")), "article_id", "left_semi"
        )
    return with_titles(ranked, log).select("rank", "article_id", "title", "views")


def assign_global_list(
    users: DataFrame, ranked: DataFrame, n: int = LIST_SIZE
) -> DataFrame:
    """Join every row of `users` with the top `n` entries of a global ranking."""
    return join_prefix(users, materialize(ranked), [], F.lit(n))


def top_n_unread(
    users: DataFrame,
    articles: DataFrame,
    order: Order,
    pairs: DataFrame,
    n: int = LIST_SIZE,
) -> DataFrame:
    """Return `(user_id, rank, article_id)` for each user's top `n` `articles` not in their `pairs`.

    Each read article can exclude one candidate, so fetch `n` plus the user's read count.
    """
    read_counts = pairs.groupBy("user_id").count()
    depth = (F.coalesce("count", F.lit(0)) + n).alias("depth")
    depths = materialize(
        users.join(read_counts, "user_id", "left").select("user_id", depth)
    )
    ranked = materialize(
        top_n_per_group(articles, [], order, max_size(depths, "depth"), "place")
    )
    candidates = join_prefix(depths, ranked, [], F.col("depth"), "place")
    unread = candidates.join(pairs, ["user_id", "article_id"], "left_anti")
    return top_n_per_group(unread, ["user_id"], ["place"], n).select(
        "user_id", "rank", "article_id"
    )
