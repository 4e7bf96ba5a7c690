"""Latent factor model of the user-article matrix: fitting, rank selection and recommendations."""

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.matrix import known_users, new_users, pair_counts
from shelfwise.operators.popularity import LIST_SIZE, top_n_unread, assign_global_list
from shelfwise.operators.product_search import largest_products
from shelfwise.operators.svd import truncated_svd
from shelfwise.operators.title_search import SIMILAR_NAMES
from shelfwise.operators.vector_search import (
    DEFAULT_RECALL,
    nearest_by_cosine_approx,
    l2_norm,
)
from shelfwise.plans.concurrency import run_concurrently
from shelfwise.plans.depths import by_depth
from shelfwise.plans.joins import join_prefix, skew_safe_join, hash_salt
from shelfwise.plans.lineage import (
    freeing_shuffles,
    materialize,
    small_table,
    temporary_steps,
)
from shelfwise.plans.ranking import top_n_per_group, require_positive
from shelfwise.sources.store import Store

logger = logging.getLogger(__name__)

# The rank is the smallest number of components that explains 90% of the variance, from 2 to 50.
TARGET_VARIANCE = 0.90
MIN_COMPONENTS = 2
MAX_COMPONENTS = 50
# Minimum matrix dimensions for factorisation to produce useful recommendations.
MIN_USERS = 2
MIN_ARTICLES = 3
# If a user's factor norm is below this threshold, all their scores are 0 to nine decimal places.
NO_SIGNAL = 4e-10
# Approximate maximum block size and minimum block count for aggregating user factors.
PAIRS_PER_BLOCK = 2_000_000
MIN_BLOCKS = 4


@dataclass(frozen=True)
class FactorModel:
    """Truncated SVD model: matrix shape, singular values and `(article_id, readers, factors)`."""

    users: int
    articles: int
    sigma: tuple[float, ...]
    factors: DataFrame

    def leading(self, rank: int) -> "FactorModel":
        """Return the model truncated to its first `rank` components."""
        require_positive(rank=rank)
        factors = self.factors.withColumn("factors", F.slice("factors", 1, rank))
        return FactorModel(self.users, self.articles, self.sigma[:rank], factors)

    def can_recommend(self) -> bool:
        """Return whether the matrix is large enough to produce meaningful recommendations."""
        return self.users >= MIN_USERS and self.articles >= MIN_ARTICLES

    def save(self, store: Store) -> None:
        """Write the model to `store`."""
        schema = "users bigint, articles bigint, sigma array<double>"
        spectrum = small_table(
            store.spark, [(self.users, self.articles, list(self.sigma))], schema
        )
        store.replace_together(article_factors=self.factors, singular_values=spectrum)

    @classmethod
    def load(cls, store: Store) -> "FactorModel":
        """Load a model written by `save`."""
        factors, spectrum = store.read_together("article_factors", "singular_values")
        num_users, num_articles, sigma = spectrum.first()
        return cls(num_users, num_articles, tuple(sigma), factors)


@dataclass(frozen=True)
class RankChoice:
    """The selected rank `k` and its cumulative explained variance ratio."""

    components: int
    k: int
    cum_evr: float | None
    target_reached: bool


def fit_factors(pairs: DataFrame, max_components: int = MAX_COMPONENTS) -> FactorModel:
    """Fit a truncated SVD with one component fewer than articles, capped at `max_components`."""
    reader_counts = materialize(pair_counts(pairs, "article_id", "readers"))
    num_users, num_articles = run_concurrently(
        pairs.sparkSession, known_users(pairs).count, reader_counts.count
    )
    if not num_articles:
        empty_factors = F.array().cast("array<double>")
        return FactorModel(0, 0, (), reader_counts.withColumn("factors", empty_factors))
    rank = min(max_components, max(num_articles - 1, MIN_COMPONENTS))
    with temporary_steps(pairs.sparkSession) as keep, freeing_shuffles(
        pairs.sparkSession
    ):
        sigma, factors = truncated_svd(pairs, rank)
        factors = keep(reader_counts.join(factors, "article_id"))
    return FactorModel(num_users, num_articles, tuple(sigma.tolist()), factors)


def explained_variance(
    model: FactorModel, max_components: int = MAX_COMPONENTS
) -> DataFrame:
    """Return each component's explained variance ratio as `(component, sigma, evr, cum_evr)`.

    The matrix is not centred, so the ratios do not necessarily decrease with the singular values.
    """
    num_components = (
        min(max_components, model.articles - 1) if model.articles >= MIN_ARTICLES else 0
    )
    sigma = np.pad(model.sigma, (0, num_components))[:num_components].tolist()
    spectrum = small_table(
        model.factors.sparkSession,
        list(enumerate(sigma, 1)),
        "component int, sigma double",
    )
    read_rate = F.col("readers") / max(model.users, 1)
    moments = (
        model.factors.select("readers", F.posexplode("factors"))
        .groupBy((F.col("pos") + 1).alias("component"))
        .agg(
            F.sum(read_rate * F.col("col")).alias("mean"),
            F.sum(read_rate * (1 - read_rate)).alias("total"),
        )
    )
    variance = F.greatest(
        F.col("sigma") ** 2 / max(model.users, 1) - F.col("mean") ** 2, F.lit(0)
    )
    evr = F.coalesce(F.try_divide(variance, "total"), F.lit(0.0))
    curve = spectrum.join(moments, "component", "left").select(
        *spectrum.columns, evr.alias("evr")
    )
    return curve.withColumn("cum_evr", F.sum("evr").over(Window.orderBy("component")))


def choose_rank(curve: DataFrame, target: float = TARGET_VARIANCE) -> RankChoice:
    """Select the lowest rank whose `explained_variance` reaches `target`, else all components."""
    cum_evrs = [
        cum_evr for _, cum_evr in sorted(curve.select("component", "cum_evr").collect())
    ]
    candidate_ranks = [k for k, cum_evr in enumerate(cum_evrs, 1) if cum_evr >= target]
    k = max(min(candidate_ranks, default=len(cum_evrs)), MIN_COMPONENTS)
    return RankChoice(
        len(cum_evrs), k, cum_evrs[:k][-1] if cum_evrs else None, bool(candidate_ranks)
    )


def user_factors(model: FactorModel, pairs: DataFrame) -> DataFrame:
    """Return `(user_id, factors)` by summing the factors of each user's articles.

    This works both for training users and for folding in new ones. Except for small inputs, readers
    are grouped into user blocks so that an article's factors are shuffled only once per block.
    """
    sums_sql = ", ".join(f"sum(factors[{i}])" for i in range(len(model.sigma)))
    factor_sum = F.expr(f"array({sums_sql})").cast("array<double>").alias("factors")
    num_pairs = pairs.count()
    if num_pairs * MIN_BLOCKS <= PAIRS_PER_BLOCK:
        return (
            pairs.join(model.factors, "article_id").groupBy("user_id").agg(factor_sum)
        )
    num_blocks = max(num_pairs // PAIRS_PER_BLOCK + 1, MIN_BLOCKS)
    return (
        pairs.groupBy(
            "article_id", hash_salt(F.lit(num_blocks), "user_id").alias("block")
        )
        .agg(F.collect_list("user_id").alias("users"))
        .join(model.factors, "article_id")
        .repartitionById(num_blocks, "block")
        .select("block", F.explode("users").alias("user_id"), "factors")
        .groupBy("block", "user_id")
        .agg(factor_sum)
        .drop("block")
    )


def similar_articles(
    model: FactorModel, n: int = LIST_SIZE, recall: float = DEFAULT_RECALL
) -> DataFrame:
    """Find each article's `n` nearest neighbours in latent space.

    Returns `(article_id, rank, similar_id, cosine)` with at least the given `recall` and exact
    cosine similarities. A recall of 1 gives an exact search, but compares most article pairs.
    """
    vectors = model.factors.selectExpr("article_id AS id", "factors AS vector")
    return nearest_by_cosine_approx(vectors, n, recall).withColumnsRenamed(
        SIMILAR_NAMES
    )


def answer_requests(
    model: FactorModel, requests: DataFrame, recall: float = 1
) -> DataFrame:
    """Add `rank`, `similar_id` and `cosine` to valid requests with `article_id` and `top_n`.

    Each article is searched once. Articles missing from the model get no results. When `recall` is
    below 1, the extent of the search depends on the whole batch of requests.
    """

    def search(queries: DataFrame, n: int) -> DataFrame:
        return nearest_by_cosine_approx(vectors, n, recall, queries).withColumnsRenamed(
            SIMILAR_NAMES
        )

    vectors = model.factors.selectExpr("article_id AS id", "factors AS vector")
    query_depths = materialize(
        requests.groupBy("article_id").max("top_n").toDF("id", "depth")
    )
    return join_prefix(
        requests,
        by_depth(query_depths, "depth", search),
        ["article_id"],
        F.col("top_n"),
    )


def recommend(
    model: FactorModel,
    pairs: DataFrame,
    n: int = LIST_SIZE,
    user_vectors: DataFrame | None = None,
) -> DataFrame:
    """Return `(user_id, rank, article_id, score)` for each user's top-scoring unread articles.

    Covers every user in `pairs` who has read an article in the model. Precomputed `user_factors`
    can be passed as `user_vectors`, from either this model or the one it was truncated from.
    """
    if not model.can_recommend():
        logger.warning("too few users or articles for latent recommendations")
        empty_pairs = pairs.limit(0)
        return empty_pairs.selectExpr(
            "user_id", "0 AS rank", "article_id", "0D AS score"
        )

    truncated_factors = F.slice("factors", 1, len(model.sigma))
    users = (
        user_vectors.withColumn("factors", truncated_factors)
        if user_vectors
        else user_factors(model, pairs)
    )
    users = materialize(users.withColumn("length", l2_norm("factors")))
    has_signal = F.col("length") >= NO_SIGNAL
    scored = largest_products(
        users.filter(has_signal).selectExpr("user_id AS id", "factors AS vector"),
        model.factors.selectExpr("article_id AS other", "factors AS vector"),
        pairs.selectExpr("user_id AS id", "article_id AS other"),
        n,
    ).selectExpr("id AS user_id", "rank", "other AS article_id", "score")

    # All articles tie for these users, so no upper bound could terminate their search early.
    zero_score_users = users.filter(~has_signal).select("user_id")
    if zero_score_users.isEmpty():
        return scored
    ranked_by_id = top_n_unread(
        zero_score_users, model.factors.select("article_id"), ["article_id"], pairs, n
    )
    return scored.union(ranked_by_id.withColumn("score", F.lit(0.0)))


def recommend_or_popular(
    model: FactorModel,
    users: DataFrame,
    pairs: DataFrame,
    n: int = LIST_SIZE,
    user_vectors: DataFrame | None = None,
) -> DataFrame:
    """Run `recommend` for `users` and add `source`. Cold-start users get the most read articles."""
    histories = materialize(
        pairs.join(users, "user_id", "left_semi").join(
            model.factors, "article_id", "left_semi"
        )
    )
    latent = recommend(model, histories, n, user_vectors).withColumn(
        "source", F.lit("latent")
    )
    if not model.can_recommend():
        return latent
    most_read = top_n_per_group(
        model.factors.drop("factors"), [], [F.desc("readers"), "article_id"], n
    )
    popular = assign_global_list(new_users(users, histories), most_read, n)
    return latent.union(
        popular.selectExpr("user_id", "rank", "article_id", "NULL", "'popular'")
    )


def answer_user_requests(
    model: FactorModel, pairs: DataFrame, requests: DataFrame
) -> DataFrame:
    """Add `rank`, `article_id`, `score` and `source` to valid requests with `user_id` and `top_n`.

    Only requesting users are scored, once each. Users without `pairs` get the most read articles.
    """
    histories = materialize(pairs.join(known_users(requests), "user_id", "left_semi"))
    columns = [*requests.columns, "rank", "article_id"]
    top_n = F.col("top_n")

    def process_batch(batch: DataFrame, n: int) -> DataFrame:
        recs = recommend(
            model, histories.join(known_users(batch), "user_id", "left_semi"), n
        )
        most_read = top_n_per_group(
            model.factors.drop("factors"), [], [F.desc("readers"), "article_id"], n
        )
        cold_start_requests = skew_safe_join(
            batch, known_users(histories), "user_id", "left_anti"
        )
        personalized = join_prefix(batch, recs, ["user_id"], top_n)
        popular = join_prefix(cold_start_requests, materialize(most_read), [], top_n)
        return personalized.selectExpr(*columns, "score", "'latent' AS source").union(
            popular.selectExpr(*columns, "NULL", "'popular'")
        )

    return by_depth(requests, "top_n", process_batch)
