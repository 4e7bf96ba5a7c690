"""User-based collaborative filtering.

Each user's neighbors are selected in descending order of similarity. A neighbor contributes all of
their articles that the user has not read, and selection stops after the neighbor who exhausts the
candidate budget, counting duplicates. Similarity is used only to select neighbors; the candidates
are ranked by popularity.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.ordering import order_by_views_desc
from shelfwise.operators.matrix import PAIR_COLUMNS, distinct_pairs, known_users
from shelfwise.operators.neighbors import index_histories
from shelfwise.operators.overlap import OverlapSearch
from shelfwise.operators.popularity import LIST_SIZE, article_views
from shelfwise.operators.set_index import SetIndex
from shelfwise.plans.depths import by_depth
from shelfwise.plans.joins import (
    explode_salts,
    join_prefix,
    skew_safe_join,
    hash_salt,
    split_by_bloom_filter,
    repartition_fixed,
    ensure_min_partitions,
)
from shelfwise.plans.lineage import materialize, materialize_all
from shelfwise.plans.ranking import (
    top_n_per_group,
    max_size,
    require_positive,
    running_totals,
)

# Histories that fan out to many users are split into pages of about this many articles.
PAGE_ARTICLES = 64
# Users with longer histories are treated as crawlers, whose pairs are never shuffled to one task.
MAX_HISTORY = 10_000


@dataclass(frozen=True)
class Strategy:
    """The tie-break for equally similar neighbors and the candidate budget per recommendation."""

    well_read_first: bool
    budget_per_entry: int


BASIC = Strategy(well_read_first=False, budget_per_entry=1)
IMPROVED = Strategy(well_read_first=True, budget_per_entry=3)


class CollaborativeModel:
    """Neighborhood model over `pairs` for up to `n` recommendations per user with either strategy.

    `views` is the output of `article_views`. If given, `sizes` holds distinct `(user_id, top_n)`
    rows with `top_n <= n` and restricts the search to those users; a larger `top_n` also raises the
    candidate budget. Users whose `id` matches the `guest` predicate are excluded as neighbors.
    Models built on the same pairs can share an `index`.
    """

    def __init__(
        self,
        pairs: DataFrame,
        views: DataFrame,
        n: int = LIST_SIZE,
        sizes: DataFrame | None = None,
        guest: Column | None = None,
        index: SetIndex | None = None,
    ):
        require_positive(n=n)
        self.n = n
        self.pairs = pairs
        self._views = views
        self._sizes = sizes
        quotas = sizes and sizes.select("user_id", _budget(IMPROVED)).toDF(
            "id", "quota"
        )
        max_budget = n * IMPROVED.budget_per_entry
        self._search = OverlapSearch(
            index or index_histories(pairs, sizes), max_budget, quotas, guest
        )

    @classmethod
    def of_log(
        cls, log: DataFrame, n: int = LIST_SIZE, users: DataFrame | None = None
    ) -> "CollaborativeModel":
        """Build a model from a view log for the given `users`, or for all users by default."""
        sizes = users and known_users(users).withColumn("top_n", F.lit(n))
        return cls(materialize(distinct_pairs(log)), article_views(log), n, sizes)

    def recommend(self, strategy: Strategy = IMPROVED) -> DataFrame:
        """Return each user's top unread articles as `(user_id, rank, article_id, views)`."""
        return self.sized_lists(strategy).drop("top_n")

    def sized_lists(self, strategy: Strategy = IMPROVED) -> DataFrame:
        """Return the output of `recommend` with each list's requested `top_n`."""
        sort_cols = order_by_views_desc()
        neighbors = self.walks(strategy)
        neighbor_articles = self._offers(neighbors, self._views)
        neighbor_articles = top_n_per_group(
            neighbor_articles,
            ["neighbor_id"],
            sort_cols,
            max_size(neighbors, _candidate_depth()),
            "place",
        )
        rank = F.row_number().over(
            Window.partitionBy("user_id", "top_n").orderBy(*sort_cols)
        )
        ranked = (
            self._best_additions(neighbors, neighbor_articles)
            .withColumn("rank", rank)
            .filter("rank <= top_n")
        )
        return ranked.select("user_id", "top_n", "rank", "article_id", "views")

    def recommend_diversified(
        self, listed_articles: DataFrame, per_category: int = 3
    ) -> DataFrame:
        """Return `IMPROVED` recommendations with at most `per_category` articles per category.

        Categories come from `listed_articles`, and uncategorized articles count as one category.
        Short lists are not backfilled.
        """
        require_positive(per_category=per_category)
        sort_cols = order_by_views_desc()
        neighbors = self.walks(IMPROVED)
        articles = self._views.join(
            listed_articles.select("article_id", "category"), "article_id", "left"
        )

        # Prune an article if its neighbor's higher-ranked ones already fill its category or the list.
        depth = per_category + max_size(neighbors, "similarity")
        neighbor_articles = self._offers(neighbors, articles)
        neighbor_articles = top_n_per_group(
            neighbor_articles,
            ["neighbor_id", "category"],
            sort_cols,
            depth,
            "in_category",
        )
        within_cap = (F.col("in_category") <= per_category).cast("int")
        num_partitions = self._search.tasks
        neighbor_articles = running_totals(
            neighbor_articles,
            ["neighbor_id"],
            sort_cols,
            num_partitions,
            in_list=within_cap,
        )
        neighbor_articles = neighbor_articles.withColumn(
            "place",
            F.greatest("in_list", F.col("in_category") + (self.n - per_category)),
        )

        candidates = self._best_additions(neighbors, neighbor_articles, "category")
        capped = top_n_per_group(
            candidates, ["user_id", "category"], sort_cols, per_category, "in_category"
        )
        ranked = top_n_per_group(capped, ["user_id"], sort_cols, self.n)
        return ranked.select("user_id", "rank", "article_id", "category")

    def candidates(self, strategy: Strategy = IMPROVED) -> DataFrame:
        """Return all candidate articles with their `supporters` count and first supporting neighbor.

        The budget bounds the candidates from all neighbors but the last. The last neighbor's
        history makes up most of the result, so it is joined in pages and exploded only after the
        final shuffle.
        """
        reverse_rank = F.row_number().over(
            Window.partitionBy("user_id").orderBy(F.desc("step"))
        )
        neighbors = materialize(
            self.walks(strategy).withColumn("is_last", reverse_rank == 1)
        )
        histories = self.pairs.selectExpr("user_id AS neighbor_id", "article_id")
        num_pages = F.ceil(F.count("*") / PAGE_ARTICLES).alias("pages")
        page_counts = materialize(histories.groupBy("neighbor_id").agg(num_pages))
        prior_candidates, last_neighbors = materialize_all(
            self._additions(neighbors.filter("NOT is_last")),
            neighbors.filter("is_last").join(page_counts, "neighbor_id"),
        )

        page = hash_salt(F.col("pages"), "article_id").alias("page")
        join_keys = ["neighbor_id", "page"]
        overlap = (
            self.pairs.select(*PAIR_COLUMNS)
            .union(prior_candidates.select(*PAIR_COLUMNS))
            .join(last_neighbors, "user_id")
        )
        overlap = overlap.join(histories, ["neighbor_id", "article_id"], "left_semi")
        overlap = materialize(overlap.select(*PAIR_COLUMNS, page))
        supporters = F.col("supporters") + F.col("page").isNotNull().cast("long")
        prior_candidates = (
            prior_candidates.join(overlap, PAIR_COLUMNS, "left")
            .withColumn("supporters", supporters)
            .drop("page")
        )

        exclusions = overlap.groupBy("user_id", "page").agg(
            F.collect_list("article_id").alias("skipped")
        )
        user_pages = last_neighbors.withColumn("page", explode_salts(F.col("pages")))
        user_pages = user_pages.join(exclusions, ["user_id", "page"], "left")
        history_pages = histories.join(page_counts, "neighbor_id").groupBy(
            "neighbor_id", page
        )
        history_pages = self._spread(
            history_pages.agg(F.collect_list("article_id").alias("articles")),
            *join_keys,
        )
        new_candidates = self._spread(user_pages, *join_keys).join(
            history_pages.hint("merge"), join_keys
        )
        explode_expr = (
            "explode(if(skipped IS NULL, articles, array_except(articles, skipped)))"
        )
        new_candidates = new_candidates.selectExpr(
            "user_id", explode_expr, "1L", "neighbor_id", "similarity"
        )
        return prior_candidates.union(new_candidates)

    def walks(self, strategy: Strategy) -> DataFrame:
        """Return `(user_id, top_n, step, neighbor_id, similarity)` for contributing neighbors."""
        if not 1 <= strategy.budget_per_entry <= IMPROVED.budget_per_entry:
            raise ValueError(f"the model is not built for the budget of {strategy}")
        target_users = self._search.stand_ins.withColumnRenamed("id", "user_id")
        if self._sizes is None:
            target_users = target_users.withColumn("top_n", F.lit(self.n))
        else:
            target_users = target_users.join(self._sizes, "user_id")
        budget_fraction = strategy.budget_per_entry / IMPROVED.budget_per_entry
        contributors = self._search.contributors(
            strategy.well_read_first, budget_fraction
        )
        return materialize(
            skew_safe_join(target_users, contributors, "stand_in")
            .filter(F.col("added_before") < _budget(strategy))
            .selectExpr(
                "user_id", "top_n", "rank AS step", "other AS neighbor_id", "similarity"
            )
        )

    def _spread(self, rows: DataFrame, *keys: str) -> DataFrame:
        return repartition_fixed(rows, *keys, tasks=self._search.tasks)

    def _unread(self, offered: DataFrame) -> DataFrame:
        return ensure_min_partitions(
            offered, *PAIR_COLUMNS, tasks=self._search.tasks
        ).join(self.pairs, PAIR_COLUMNS, "left_anti")

    def _additions(self, neighbors: DataFrame) -> DataFrame:
        """Compute `candidates` for a subset of the selected neighbors."""
        histories = self._spread(self.pairs, *PAIR_COLUMNS).withColumnRenamed(
            "user_id", "neighbor_id"
        )
        candidates = self._spread(neighbors, "user_id", "neighbor_id").join(
            histories, "neighbor_id"
        )
        return (
            self._unread(candidates)
            .groupBy(*PAIR_COLUMNS)
            .agg(
                F.count("*").alias("supporters"),
                F.min_by("neighbor_id", "step").alias("first_neighbor_id"),
                F.max("similarity").alias("similarity"),
            )
        )

    def _offers(self, neighbors: DataFrame, articles: DataFrame) -> DataFrame:
        """Join the selected neighbors' histories with `articles`.

        Bloom filter false positives may let a few other users' histories through.
        """
        histories = self.pairs.withColumnRenamed("user_id", "neighbor_id")
        return skew_safe_join(
            split_by_bloom_filter(histories, neighbors, ["neighbor_id"])[0],
            articles,
            "article_id",
        )

    def _best_additions(
        self, neighbors: DataFrame, neighbor_articles: DataFrame, *extra_cols: str
    ) -> DataFrame:
        """Return the distinct unread candidates that could rank in a user's `top_n`.

        The rest of a long history is never replicated. The budget bounds the candidates per user,
        so it is safe to partition by user from here on. The same shuffle co-locates each user's own
        pairs, which are used to filter out articles they have already read.
        """
        neighbor_articles, read_pairs = materialize(
            neighbor_articles
        ), self.pairs.select(*PAIR_COLUMNS)
        if self._sizes is not None:
            read_pairs, _ = split_by_bloom_filter(read_pairs, neighbors, ["user_id"])

        def get_candidates(neighbor_subset: DataFrame) -> DataFrame:
            candidates = join_prefix(
                neighbor_subset,
                neighbor_articles,
                ["neighbor_id"],
                _candidate_depth(),
                "place",
            )
            return candidates.select(*PAIR_COLUMNS, "top_n", "views", *extra_cols)

        crawlers = self._search.sizes.filter(F.col("size") > MAX_HISTORY).selectExpr(
            "id AS user_id"
        )
        if crawlers.isEmpty():
            candidates = get_candidates(self._spread(neighbors, "user_id"))
        else:
            crawlers = materialize(crawlers)
            crawler_candidates = get_candidates(
                materialize(neighbors.join(crawlers, "user_id", "left_semi"))
            )
            crawler_candidates = crawler_candidates.join(
                read_pairs.join(crawlers, "user_id", "left_semi"),
                PAIR_COLUMNS,
                "left_anti",
            )
            neighbors, read_pairs = (
                df.join(crawlers, "user_id", "left_anti")
                for df in (neighbors, read_pairs)
            )
            candidates = get_candidates(self._spread(neighbors, "user_id")).unionByName(
                crawler_candidates
            )

        combined = self._spread(
            candidates.unionByName(read_pairs, allowMissingColumns=True), "user_id"
        )
        is_read = F.max(F.col("top_n").isNull()).over(Window.partitionBy(*PAIR_COLUMNS))
        return (
            combined.withColumn("is_read", is_read)
            .filter("NOT is_read")
            .drop("is_read")
            .distinct()
        )


def recommend(
    log: DataFrame,
    strategy: Strategy = IMPROVED,
    n: int = LIST_SIZE,
    users: DataFrame | None = None,
) -> DataFrame:
    """Build a `CollaborativeModel` from `log` and return its recommendations."""
    return CollaborativeModel.of_log(log, n, users).recommend(strategy)


def answer_requests(
    pairs: DataFrame,
    views: DataFrame,
    requests: DataFrame,
    strategy: Strategy = IMPROVED,
    guest: Column | None = None,
    index: SetIndex | None = None,
) -> DataFrame:
    """Add `rank`, `article_id` and `source` to valid requests with `user_id` and `top_n`.

    Known users get their neighbors' articles, or no rows if there are no unread candidates.
    Cold-start users get the most viewed articles. See `CollaborativeModel` for the other arguments.
    """
    warm_users = known_users(pairs).withColumn("_known", F.lit(True))
    output_cols = [*requests.columns, "rank", "article_id"]
    index = index or index_histories(pairs, requests)

    def recommend_batch(batch: DataFrame, n: int) -> DataFrame:
        sizes = materialize(
            batch.filter("_known").select("user_id", "top_n").distinct()
        )
        recommendations = CollaborativeModel(
            pairs, views, n, sizes, guest, index
        ).sized_lists(strategy)
        personalized = batch.join(recommendations, ["user_id", "top_n"])
        most_viewed = materialize(top_n_per_group(views, [], order_by_views_desc(), n))
        cold_start = join_prefix(
            batch.filter("_known IS NULL"), most_viewed, [], F.col("top_n")
        )
        return personalized.select(
            *output_cols, F.lit("neighbors").alias("source")
        ).union(cold_start.select(*output_cols, F.lit("popular")))

    return by_depth(
        materialize(skew_safe_join(requests, warm_users, "user_id", "left")),
        "top_n",
        recommend_batch,
    )


def _budget(strategy: Strategy) -> Column:
    return F.col("top_n").cast("long") * strategy.budget_per_entry


def _candidate_depth() -> Column:
    """Return how many of a neighbor's top articles are needed to find `top_n` unread ones.

    The user has already read `similarity` of the neighbor's articles.
    """
    return F.col("top_n") + F.col("similarity")
