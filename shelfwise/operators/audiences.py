"""Recommend readers for cold-start articles by similarity to each user's reading history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.matrix import PAIR_COLUMNS, pair_counts
from shelfwise.operators.popularity import LIST_SIZE
from shelfwise.operators.tfidf import VECTOR_COLUMNS
from shelfwise.operators.title_search import closest_titles
from shelfwise.plans.depths import by_depth
from shelfwise.plans.lineage import materialize, materialize_all
from shelfwise.plans.ranking import top_n_per_group, with_row_number, require_positive


def build_user_profiles(interactions: DataFrame, title_vectors: DataFrame) -> DataFrame:
    """Return `user_id` and `VECTOR_COLUMNS` for the rescaled sum of each user's title vectors.

    Profile size is bounded by the vocabulary size. Users without any terms get no profile.
    """
    term_weights = title_vectors.selectExpr(
        "article_id",
        "length",
        "inline(arrays_zip(terms, raw)) AS (term_id, raw_weight)",
    )
    # Rescale so that users who read a single title get its raw weights, which the search exploits.
    raw_weights_expr = "transform(cells, cell -> round(cell.weight * scale, 13)) AS raw"
    return (
        interactions.join(term_weights, "article_id")
        .groupBy("user_id", "term_id")
        .agg(
            F.expr("sum(raw_weight / length) AS weight"), F.max("length").alias("scale")
        )
        .groupBy("user_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("term_id", "weight"))).alias("cells"),
            F.max("scale").alias("scale"),
        )
        .selectExpr("user_id", "cells.term_id AS terms", raw_weights_expr)
        .withColumn(
            "length", F.expr("sqrt(aggregate(raw, 0D, (sum, w) -> sum + w * w))")
        )
    )


def recommend_readers(
    new_vectors: DataFrame,
    title_vectors: DataFrame,
    interactions: DataFrame,
    n: int = LIST_SIZE,
) -> DataFrame:
    """Return `(article_id, rank, user_id, cosine)` for the top `n` users per new article.

    Users are ranked by the cosine similarity between their profile (see `build_user_profiles`) and
    the article's vector. Only positive similarities qualify, and users who have already read the
    article are excluded. Ties are broken by higher interaction count, then by lower user id.
    """
    require_positive(n=n)
    # The search breaks ties by id, so key users by their tie-break rank. Article keys count down
    # from zero.
    user_keys = with_row_number(
        pair_counts(interactions, "user_id", "read"),
        [],
        [F.desc("read"), "user_id"],
        "key",
    )
    reader_counts = pair_counts(
        interactions.join(new_vectors, "article_id", "left_semi"),
        "article_id",
        "readers",
    )
    article_queries = new_vectors.join(reader_counts, "article_id", "left").withColumns(
        {
            "key": -F.monotonically_increasing_id(),
            "top_n": F.coalesce("readers", F.lit(0)) + n,
        }
    )
    user_profiles = build_user_profiles(interactions, title_vectors).join(
        user_keys, "user_id"
    )
    article_queries, user_profiles = materialize_all(article_queries, user_profiles)

    def find_nearest_users(query_batch: DataFrame, depth: int) -> DataFrame:
        queries = query_batch.selectExpr("key AS article_id", "top_n", *VECTOR_COLUMNS)
        profiles = user_profiles.selectExpr(
            "key AS article_id", "read > 1 AS is_sum", *VECTOR_COLUMNS
        )
        nearest_users = closest_titles(queries, profiles, depth)
        return materialize(nearest_users.toDF("key", "place", "user_key", "cosine"))

    candidates = (
        by_depth(article_queries, "top_n", find_nearest_users)
        .join(article_queries.select("key", "article_id"), "key")
        .join(user_profiles.selectExpr("key AS user_key", "user_id"), "user_key")
        .join(interactions, PAIR_COLUMNS, "left_anti")
    )
    ranked = top_n_per_group(candidates, ["article_id"], ["place"], n)
    return ranked.select("article_id", "rank", "user_id", "cosine")
