"""Exact nearest-neighbour search over titles by cosine similarity, without a self-join on terms.

Titles with the same raw weights for the terms they share with a query have the same dot product
with it, so the one with the smallest norm has the highest cosine. A short title is therefore
indexed under every subset of its terms, each index bucket keeps only its top few titles, and a
query looks up the buckets of its own subsets. The work per title is bounded however frequent its
terms are.

Long titles have too many subsets and are searched through `term_postings`. So are sums of title
vectors: their weights rarely repeat, so each would get its own bucket that every query has to read.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.ordering import order_by_score_desc
from shelfwise.operators.popularity import LIST_SIZE
from shelfwise.operators.term_postings import TermPostings
from shelfwise.operators.tfidf import VECTOR_COLUMNS
from shelfwise.plans.concurrency import run_concurrently
from shelfwise.plans.copies import search_once_per_value
from shelfwise.plans.joins import join_prefix, repartition_fixed
from shelfwise.plans.lineage import materialize
from shelfwise.plans.ranking import top_n_per_group, require_positive

MAX_SHORT_TERMS = 6
# Norms within this relative tolerance can give cosines that tie after rounding.
LENGTH_TOLERANCE = 1e-6

SIMILAR_NAMES = {"id": "article_id", "other": "similar_id", "score": "cosine"}


def closest_titles(
    queries: DataFrame,
    targets: DataFrame,
    n: int = LIST_SIZE,
    group_col: str | None = None,
) -> DataFrame:
    """Return `(article_id, rank, similar_id, cosine)` for each query's `n` nearest other targets.

    Both inputs are title vectors. Queries may have a per-row `top_n` of at most `n`. Only positive
    cosines are returned, unless `group_col` names a column of both inputs: then matches are limited
    to the query's group and padded with zero-cosine targets. Targets may have an `is_sum` column,
    which flags sums of several title vectors and affects only performance.
    """
    require_positive(n=n)
    group = (F.col(group_col) if group_col else F.lit(0)).alias("group")
    depth = (F.col("top_n") if "top_n" in queries.columns else F.lit(n)).alias("depth")
    is_sum = (F.col("is_sum") if "is_sum" in targets.columns else F.lit(False)).alias(
        "is_sum"
    )

    def select_top_k(candidates: DataFrame) -> DataFrame:
        scored = candidates.groupBy("id", "depth", "other").agg(
            F.max("score").alias("score")
        )
        ranked = top_n_per_group(
            scored, ["id"], order_by_score_desc("score", "other"), n + 1
        )
        return ranked.filter("rank <= depth")

    def search(query_df: DataFrame, target_df: DataFrame) -> DataFrame:
        query_df = query_df.withColumn("is_sum", F.lit(False))
        is_short = (F.size("terms") <= MAX_SHORT_TERMS) & ~F.col("is_sum")
        candidates, postings = run_concurrently(
            query_df.sparkSession,
            lambda: _by_subsets(
                query_df.filter(is_short), target_df.filter(is_short), n + 1
            ),
            lambda: TermPostings(query_df, target_df, is_short, n + 1),
        )
        if group_col:
            candidates = candidates.union(
                _zero_score_fallback(query_df, target_df, n + 1)
            )
        first_pass = materialize(select_top_k(candidates.union(postings.heaviest())))
        return select_top_k(first_pass.drop("rank").union(postings.rivals(first_pass)))

    return search_once_per_value(
        queries.select(F.col("article_id").alias("id"), depth, group, *VECTOR_COLUMNS),
        targets.select(
            F.col("article_id").alias("other"), group, is_sum, *VECTOR_COLUMNS
        ),
        ["group", *VECTOR_COLUMNS],
        n,
        search,
    ).withColumnsRenamed(SIMILAR_NAMES)


def positive_cosines(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add `cosine` to `(article_id, similar_id)`, dropping pairs that share no term."""
    other_vectors = vectors.selectExpr(
        "article_id AS similar_id", *(f"{c} AS other_{c}" for c in VECTOR_COLUMNS)
    )
    product = "raw[array_position(terms, term) - 1] * other_raw[array_position(other_terms, term) - 1]"
    dot = f"aggregate(array_intersect(terms, other_terms), 0D, (total, term) -> total + {product})"
    return (
        pairs.join(vectors.select("article_id", *VECTOR_COLUMNS), "article_id")
        .join(other_vectors, "similar_id")
        .filter("arrays_overlap(terms, other_terms)")
        .selectExpr(*pairs.columns, f"{dot} / (length * other_length) AS cosine")
    )


def _explode_term_subsets(vectors: DataFrame, key: str) -> DataFrame:
    """Explode vectors to one row per non-empty term subset, filtering `terms` and `raw` to it."""

    def filter_to_subset(column: str) -> Column:
        return F.expr(f"filter({column}, (value, place) -> bit_get(subset, place) = 1)")

    return (
        repartition_fixed(vectors.filter("length > 0"), key)
        .withColumn(
            "subset", F.expr("explode(sequence(1, shiftleft(1, size(terms)) - 1))")
        )
        .withColumns(
            {"terms": filter_to_subset("terms"), "raw": filter_to_subset("raw")}
        )
        .withColumn("hash", F.xxhash64("group", "terms"))
        .drop("subset")
    )


def _by_subsets(queries: DataFrame, targets: DataFrame, max_depth: int) -> DataFrame:
    """Return lower bounds on cosines, including the exact cosines of each query's top targets.

    Spark's size estimates miss the row explosion from the subsets, so hints prevent broadcast joins.
    """

    def round_up_depth(column: str) -> Column:
        """Round up to one of a few cutoff depths, so that few ranks need a check for ties."""
        next_power = 2 ** F.greatest(F.ceil(F.log2(column)), F.lit(4))
        return F.least(next_power.cast("long"), F.lit(max_depth))

    bucket_keys = ["hash", "group", "terms", "other_raw"]
    renames = {"raw": "other_raw", "length": "other_length"}
    indexed = _explode_term_subsets(targets, "other").withColumnsRenamed(renames)
    top_targets = materialize(
        top_n_per_group(indexed, bucket_keys, ["other_length", "other"], max_depth)
    )

    # A title whose norm is just above the cutoff may tie with the last one read and have a lower id.
    cutoffs = top_targets.filter(F.col("rank") == round_up_depth("rank"))
    cutoffs = cutoffs.selectExpr(*bucket_keys, "rank", "other_length AS cut")
    ties = indexed.join(cutoffs.hint("merge"), bucket_keys).filter(
        f"other_length > cut AND other_length < cut * (1 + {LENGTH_TOLERANCE})"
    )
    ties = top_n_per_group(
        ties, [*bucket_keys, "rank", "other_length"], ["other"], max_depth, "place"
    )
    candidates = top_targets.union(ties.select(*top_targets.columns)).hint("merge")

    matches = join_prefix(
        _explode_term_subsets(queries, "id"),
        candidates,
        bucket_keys[:-1],
        round_up_depth("depth"),
    )
    dot = " + ".join(
        f"coalesce(get(raw, {i}) * get(other_raw, {i}), 0)"
        for i in range(MAX_SHORT_TERMS)
    )
    return matches.selectExpr(
        "id", "depth", "other", f"({dot}) / (length * other_length) AS score"
    )


def _zero_score_fallback(
    queries: DataFrame, targets: DataFrame, max_depth: int
) -> DataFrame:
    fallback_targets = top_n_per_group(
        targets.select("group", "other"), ["group"], ["other"], max_depth
    )
    matches = join_prefix(queries, fallback_targets, ["group"], F.col("depth"))
    return matches.selectExpr("id", "depth", "other", "0D AS score")
