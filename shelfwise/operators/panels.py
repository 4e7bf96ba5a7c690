"""Approximate nearest-neighbor search for users, linear in the number of pairs at any density.

Each article's readers are paired with a panel of its most active readers. The panel members that
co-occur most often with a user become candidates, and only those get an exact overlap count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.sampling import sample_size
from shelfwise.operators.matrix import PAIR_COLUMNS, known_users, pair_counts
from shelfwise.operators.neighbors import similar_users
from shelfwise.operators.popularity import LIST_SIZE
from shelfwise.plans.joins import (
    skew_safe_join,
    hash_salt,
    repartition_fixed,
    ensure_min_partitions,
)
from shelfwise.plans.lineage import materialize
from shelfwise.plans.ranking import top_n_per_group

# Panels miss most readers of the most popular articles, so those are compared with a bitmask.
MASKED_ARTICLES = 63
# Each task aggregates and ranks about this many (reader, panel member) co-occurrences.
MEETINGS_PER_TASK = 1_000_000


def approximate_similar_users(
    pairs: DataFrame, n: int = LIST_SIZE, quality: float = 0.9
) -> DataFrame:
    """Return approximate neighbors with exact scores: `(user_id, rank, neighbor_id, similarity)`.

    `quality` is the target fraction of the exact neighbors' total similarity. The panel size
    doubles until it exceeds that target by a margin on a random user sample sized for that margin.
    """
    if not 0 < quality < 1:
        raise ValueError(f"quality must lie between 0 and 1, not {quality}")
    margin = (1 - quality) / 3
    enriched_pairs = _cells(pairs)
    shuffled_users = known_users(enriched_pairs).orderBy(F.xxhash64("user_id"))
    sample_users = materialize(shuffled_users.limit(sample_size(margin)))
    sample_pairs = materialize(enriched_pairs.join(sample_users, "user_id"))

    def sum_similarity(neighbors: DataFrame) -> int:
        return neighbors.agg(F.sum("similarity")).first()[0] or 0

    panel_size = 2 * n
    target_similarity = (quality + margin) * sum_similarity(
        similar_users(pairs, n, users=sample_users)
    )
    while (
        sum_similarity(
            (panels := _Panels(enriched_pairs, panel_size)).neighbors(sample_pairs, n)
        )
        < target_similarity
    ):
        panel_size *= 2
    order = [F.desc("similarity"), "neighbor_id"]
    ranked = top_n_per_group(panels.neighbors(enriched_pairs, n), ["user_id"], order, n)
    return ranked.select("user_id", "rank", "neighbor_id", "similarity")


def _cells(pairs: DataFrame) -> DataFrame:
    """Add the article's `bit` (0 if unmasked) and the user's `mask` and `read` count to pairs."""
    reader_counts = pair_counts(pairs, "article_id", "readers")
    masked_articles = top_n_per_group(
        reader_counts, [], [F.desc("readers"), "article_id"], MASKED_ARTICLES
    )
    bits = F.broadcast(
        masked_articles.selectExpr("article_id", "shiftleft(1L, rank - 1) AS bit")
    )
    with_bits = pairs.join(bits, "article_id", "left").fillna(0, ["bit"])
    user_stats = with_bits.groupBy("user_id").agg(
        F.count("*").alias("read"), F.bit_or("bit").alias("mask")
    )
    return materialize(
        repartition_fixed(
            skew_safe_join(with_bits, user_stats, "user_id"), *PAIR_COLUMNS
        )
    )


class _Panels:
    """The `size` most active readers of each article, plus the unmasked pairs outside those panels.

    Candidate generation counts every shared article whose panel includes the neighbor. That leaves
    only the neighbor's off-panel (`unseated`) articles to count, and active readers have few.
    """

    def __init__(self, enriched_pairs: DataFrame, size: int):
        self._size = size
        self._unmasked = enriched_pairs.filter("bit = 0").select(*PAIR_COLUMNS)
        panel_pairs = materialize(
            top_n_per_group(
                enriched_pairs, ["article_id"], [F.desc("read"), "user_id"], size
            )
        )
        self._unseated = materialize(
            self._unmasked.join(panel_pairs, PAIR_COLUMNS, "left_anti")
        )
        self._counts = pair_counts(self._unseated, "user_id", "unseated")
        members = F.collect_list(F.struct("user_id", "read", "mask")).alias("members")
        self._members = materialize(
            panel_pairs.groupBy("article_id")
            .agg(members)
            .selectExpr(
                "article_id",
                "members.user_id AS neighbor_id",
                "CAST(members.read AS array<int>) AS neighbor_read",
                "members.mask AS neighbor_mask",
            )
        )

    def neighbors(self, query_pairs: DataFrame, n: int) -> DataFrame:
        """Return `(user_id, neighbor_id, similarity)` candidates for the users in `query_pairs`."""
        tasks = query_pairs.count() * self._size // MEETINGS_PER_TASK + 1
        candidates = materialize(self._shortlists(query_pairs, n, tasks))
        overlaps = candidates.select("user_id", "neighbor_id", "shared").union(
            self._unmet(candidates)
        )
        return (
            ensure_min_partitions(overlaps, "user_id", tasks=tasks)
            .groupBy("user_id", "neighbor_id")
            .agg(F.sum("shared").alias("similarity"))
        )

    def _shortlists(self, query_pairs: DataFrame, n: int, tasks: int) -> DataFrame:
        """Return each user's top `n` panel members by partial overlap count (`shared`).

        Panels are exploded after the shuffle. A user with too many co-occurrences for one task is
        salted by neighbor id, so each `part` covers a subset of the members.
        """
        num_salts = F.ceil(F.col("read") * self._size / MEETINGS_PER_TASK)
        salts = F.array_distinct(
            F.transform("neighbor_id", lambda member: hash_salt(num_salts, member))
        )
        salt = F.explode(F.when(num_salts > 1, salts).otherwise(F.lit([0])))
        salted = query_pairs.join(self._members, "article_id").withColumn("part", salt)
        members = F.inline(
            F.arrays_zip("neighbor_id", "neighbor_read", "neighbor_mask")
        )
        cooccurrences = (
            repartition_fixed(salted, "user_id", "part", tasks=tasks)
            .select("user_id", "part", "read", "mask", "bit", members)
            .filter("user_id != neighbor_id")
            .filter(hash_salt(num_salts, "neighbor_id") == F.col("part"))
            .groupBy("user_id", "part", "read", "neighbor_id", "neighbor_read")
            .agg(
                F.expr(
                    "count_if(bit = 0) + max(bit_count(mask & neighbor_mask)) AS shared"
                )
            )
        )
        order = [F.desc("shared"), F.desc("neighbor_read"), "neighbor_id"]
        top_per_salt = ensure_min_partitions(
            top_n_per_group(cooccurrences, ["user_id", "part"], order, n),
            "user_id",
            tasks=tasks,
        )
        return top_n_per_group(top_per_salt, ["user_id"], order, n).drop(
            "part", "neighbor_read", "rank"
        )

    def _unmet(self, candidates: DataFrame) -> DataFrame:
        """Return one row per shared off-panel article, probing the longer list with the shorter."""
        off_panel = self._unseated.withColumnRenamed("user_id", "neighbor_id")
        candidates = skew_safe_join(
            candidates, self._counts.toDF("neighbor_id", "unseated"), "neighbor_id"
        )
        neighbor_articles = candidates.filter("unseated <= read").join(
            off_panel, "neighbor_id"
        )
        user_articles = candidates.filter("unseated > read").join(
            self._unmasked, "user_id"
        )
        shared_articles = neighbor_articles.join(
            self._unmasked, PAIR_COLUMNS
        ).unionByName(user_articles.join(off_panel, ["neighbor_id", "article_id"]))
        return shared_articles.selectExpr("user_id", "neighbor_id", "1L AS shared")
