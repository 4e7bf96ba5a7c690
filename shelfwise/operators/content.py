"""Content-based recommendations using title similarity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.ordering import order_by_score_desc, order_by_views_desc
from shelfwise.operators.matrix import PAIR_COLUMNS, known_users, pair_counts
from shelfwise.operators.popularity import LIST_SIZE, article_views, top_n_unread
from shelfwise.operators.title_search import closest_titles, positive_cosines
from shelfwise.plans.depths import by_depth
from shelfwise.plans.joins import (
    join_prefix,
    hash_salt,
    repartition_fixed,
    ensure_min_partitions,
)
from shelfwise.plans.lineage import materialize
from shelfwise.plans.ranking import top_n_per_group

# Target number of (read article, similar article) cosine scores aggregated and ranked per task.
VOTES_PER_TASK = 1_000_000


def with_categories(vectors: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add `category` from `catalog` to the vectors, dropping articles without a category."""
    return vectors.join(catalog.select("article_id", "category").dropna(), "article_id")


def answer_requests(
    vectors: DataFrame, requests: DataFrame, group_col: str
) -> DataFrame:
    """Add `rank`, `similar_id` and `cosine` to valid requests with `article_id` and `top_n`.

    Each article is searched once, among the `vectors` with the same `group_col` value.
    """
    max_top_n = materialize(
        requests.groupBy("article_id").agg(F.max("top_n").alias("top_n"))
    )
    queries = vectors.join(max_top_n, "article_id")
    similar = by_depth(
        queries, "top_n", lambda batch, n: closest_titles(batch, vectors, n, group_col)
    )
    return join_prefix(requests, similar, ["article_id"], F.col("top_n"))


def recommend(vectors: DataFrame, pairs: DataFrame, n: int = LIST_SIZE) -> DataFrame:
    """Return `(user_id, rank, article_id, score)` for unread articles similar to a user's history.

    Each read article contributes its `n` most similar titles as candidates. A candidate's score is
    the sum of its cosine similarities to the articles that contributed it. Aggregation, filtering
    of read articles and ranking share one shuffle, which is salted for very long histories.
    """
    read_vectors = vectors.join(pairs.select("article_id").distinct(), "article_id")
    similar = materialize(closest_titles(read_vectors, vectors, n))
    scores = repartition_fixed(pairs, *PAIR_COLUMNS).join(similar, "article_id")
    scores = scores.selectExpr(
        "user_id", "similar_id AS article_id", "cosine", "false AS is_read"
    )
    scores = scores.union(pairs.selectExpr(*PAIR_COLUMNS, "0D", "true"))

    salt_count = F.ceil(F.col("pairs") * n / VOTES_PER_TASK).alias("parts")
    skewed_users = (
        pair_counts(pairs, "user_id", "pairs")
        .select("user_id", salt_count)
        .filter("parts > 1")
    )
    scores = scores.join(F.broadcast(materialize(skewed_users)), "user_id", "left")
    scores = scores.withColumn(
        "part", hash_salt(F.coalesce("parts", F.lit(1)), "article_id")
    )
    num_tasks = pairs.count() * n // VOTES_PER_TASK + 1
    order = order_by_score_desc("score", "article_id")
    candidates = (
        repartition_fixed(scores, "user_id", "part", tasks=num_tasks)
        .groupBy(*PAIR_COLUMNS, "part")
        .agg(F.sum("cosine").alias("score"), F.max("is_read").alias("is_read"))
        .filter("NOT is_read")
    )
    top_per_salt = ensure_min_partitions(
        top_n_per_group(candidates, ["user_id", "part"], order, n),
        "user_id",
        tasks=num_tasks,
    )
    ranked = top_n_per_group(top_per_salt, ["user_id"], order, n)
    return ranked.select("user_id", "rank", "article_id", "score")


def blend_with_popular(
    content_recs: DataFrame, log: DataFrame, pairs: DataFrame, n: int = LIST_SIZE
) -> DataFrame:
    """Blend `content_recs` with each user's most viewed unread articles by reciprocal rank fusion.

    Every user in `log` gets recommendations. Those with little or no history rely on popularity.
    """
    popular = top_n_unread(
        known_users(log), article_views(log), order_by_views_desc(), pairs, n
    )
    fused = (
        content_recs.select(*PAIR_COLUMNS, F.col("rank").alias("content_rank"))
        .join(popular.withColumnRenamed("rank", "popular_rank"), PAIR_COLUMNS, "full")
        .selectExpr(
            "*",
            "coalesce(1 / content_rank, 0) + coalesce(1 / popular_rank, 0) AS score",
        )
    )
    ranked = top_n_per_group(
        fused, ["user_id"], order_by_score_desc("score", "article_id"), n
    )
    return ranked.select(
        "user_id", "rank", "article_id", "score", "content_rank", "popular_rank"
    )


def list_diversity(recs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return `(user_id, list_size, mean_cosine, max_cosine)` over each top-n list's article pairs.

    Popular articles appear in many lists, so lists and article pairs are deduplicated before
    computing similarities.
    """
    user_lists = materialize(
        recs.groupBy("user_id").agg(
            F.sort_array(F.collect_list("article_id")).alias("list")
        )
    )
    distinct_lists = materialize(
        user_lists.groupBy("list").agg(F.min("user_id").alias("owner"))
    )
    article_pairs = (
        repartition_fixed(distinct_lists, "owner")
        .selectExpr("owner", "list", "posexplode(list) AS (place, article_id)")
        .selectExpr(
            "owner", "article_id", "explode(slice(list, 1, place)) AS similar_id"
        )
    )
    cosines = materialize(
        positive_cosines(article_pairs.drop("owner").distinct(), vectors)
    )
    cosine_stats = (
        article_pairs.join(cosines, ["article_id", "similar_id"])
        .groupBy("owner")
        .agg(F.sum("cosine").alias("total"), F.max("cosine").alias("highest"))
    )
    scored = distinct_lists.join(cosine_stats, "owner", "left").fillna(
        0.0, ["total", "highest"]
    )
    return user_lists.join(
        scored.withColumn("list_size", F.size("list")), "list"
    ).selectExpr(
        "user_id",
        "list_size",
        "try_divide(2 * total, list_size * (list_size - 1)) AS mean_cosine",
        "if(list_size > 1, highest, NULL) AS max_cosine",
    )
