"""Resolve canonical article titles from the titles recorded in the view log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import placeholder_title
from shelfwise.plans.joins import skew_safe_join


def count_title_views(log: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate `views` and `first_seq` per article and title, including null titles."""
    return (
        log.filter("article_id IS NOT NULL")
        .groupBy(*group_cols, "article_id", "title")
        .agg(F.count("*").alias("views"), F.min("seq").alias("first_seq"))
    )


def resolve_titles(
    title_counts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per article with its most frequent title, breaking ties by first seen."""
    titled_views = F.when(F.col("title").isNotNull(), F.col("views"))
    sort_key = F.when(titled_views.isNotNull(), F.struct(-F.col("views"), "first_seq"))
    return title_counts.groupBy(*group_cols, "article_id").agg(
        F.min_by("title", sort_key).alias("title"),
        F.max(titled_views).alias("title_rows"),
        F.sum(titled_views).alias("titled_rows"),
        F.count("title").alias("variants"),
        F.sum("views").alias("views"),
    )


def modal_titles(log: DataFrame) -> DataFrame:
    """Return the most frequent title of each titled article, with row and variant counts."""
    return resolve_titles(count_title_views(log.filter("title IS NOT NULL"))).drop(
        "views"
    )


def with_titles(df: DataFrame, log: DataFrame) -> DataFrame:
    """Add each `article_id`'s title, or a placeholder for untitled and unknown articles."""
    return join_titles(df, modal_titles(log))


def join_titles(
    df: DataFrame, titles: DataFrame, join_key: str = "article_id"
) -> DataFrame:
    """`with_titles` from settled `(article_id, title)`, for the articles in the column `key`."""
    joined = skew_safe_join(
        df,
        titles.select(F.col("article_id").alias(join_key), "title"),
        join_key,
        "left",
    )
    return joined.select(
        *df.columns, F.coalesce("title", placeholder_title(join_key)).alias("title")
    )


def article_catalog(log: DataFrame) -> DataFrame:
    """`(article_id, title, synthesized)` of the articles that content models work on.

    Untitled articles are dropped, unless the log has no title at all: then all get placeholders.
    """
    if log.filter("title IS NOT NULL").isEmpty():
        articles = log.select("article_id").dropna().distinct()
        return articles.withColumns(
            {"title": placeholder_title(), "synthesized": F.lit(True)}
        )
    return modal_titles(log).select(
        "article_id", "title", F.lit(False).alias("synthesized")
    )


def catalog_per_source(views: DataFrame, source_col: str) -> DataFrame:
    """Build an independent `article_catalog` for each value of `source_col`."""
    sources = views.groupBy(source_col).agg(
        (F.count("title") == 0).alias("synthesized")
    )
    title = F.when(F.col("synthesized"), placeholder_title()).otherwise(F.col("title"))
    return (
        skew_safe_join(
            resolve_titles(count_title_views(views, [source_col]), [source_col]),
            sources,
            source_col,
        )
        .select(source_col, "article_id", title.alias("title"), "synthesized")
        .filter("title IS NOT NULL")
    )


def explode_lists_with_titles(lists: DataFrame, log: DataFrame) -> DataFrame:
    """Explode `(list_id, article_ids)` and add titles, preserving positions and duplicates."""
    exploded = lists.select(
        "list_id", F.posexplode("article_ids").alias("position", "article_id")
    )
    return with_titles(exploded.withColumn("position", F.col("position") + 1), log)


def find_uncatalogued_articles(
    listed_articles: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return listed articles missing from the catalog, with their headline as `title`."""
    headlines = listed_articles.select(
        "article_id", F.col("headline").alias("title")
    ).dropna()
    return headlines.join(catalog, "article_id", "left_anti")
