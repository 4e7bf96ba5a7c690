"""Approximate counts from bounded-size sketches, for logs where exact counts are too expensive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%, in at most 16 KB.
REGISTER_BITS = 14
# Quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# The frequent-items sketch has an error of at most 3.5 / TRACKED_ARTICLES of all views.
TRACKED_ARTICLES = 12_000
HEAVY_SHARE = 0.0015


def _distinct_sketch(*columns: str) -> Column:
    """Build an HLL sketch of rows with no null in `columns`. Hash first so empty strings count."""
    all_not_null = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))
    return F.hll_sketch_agg(F.when(all_not_null, F.xxhash64(*columns)), REGISTER_BITS)


def approximate_summary(log: DataFrame) -> DataFrame:
    """Summarize the log in one row.

    Reports the exact row count, estimated distinct users, articles and pairs, and approximate
    quantiles of views per user.
    """
    keys = {
        "users": ["user_id"],
        "articles": ["article_id"],
        "pairs": ["user_id", "article_id"],
    }
    counts = log.agg(
        F.count("*").alias("interactions"),
        *(
            F.hll_sketch_estimate(_distinct_sketch(*columns)).alias(f"unique_{name}")
            for name, columns in keys.items()
        ),
    )
    quantiles = (
        log.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .count()
        .agg(
            F.percentile_approx("count", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
                "at"
            )
        )
        .selectExpr(
            "at[0] AS p50_user_views",
            "at[1] AS p90_user_views",
            "at[2] AS p99_user_views",
        )
    )
    metrics = counts.unionByName(quantiles, allowMissingColumns=True)
    return metrics.agg(*(F.max(name).alias(name) for name in metrics.columns))


def reader_sketches(views: DataFrame) -> DataFrame:
    """Return `(article_id, sketch)`: HLL sketches of readers that can be stored and merged."""
    valid_views = views.filter("user_id IS NOT NULL AND article_id IS NOT NULL")
    return valid_views.groupBy("article_id").agg(
        _distinct_sketch("user_id").alias("sketch")
    )


def merge_reader_sketches(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Estimate readers per `article_id` from `stored` (`log_readers`) and both (`all_readers`)."""
    joined = stored.withColumnRenamed("sketch", "stored").join(
        incoming, "article_id", "full"
    )
    return joined.selectExpr(
        "article_id",
        "coalesce(hll_sketch_estimate(stored), 0) AS log_readers",
        "hll_sketch_estimate(coalesce(hll_union(stored, sketch), stored, sketch)) AS all_readers",
    )


def heavy_hitter_articles(log: DataFrame, min_share: float = HEAVY_SHARE) -> DataFrame:
    """Return articles estimated to exceed `min_share` of all views, via per-partition sketches."""
    top_k = min(int(2 / min_share), TRACKED_ARTICLES)
    return (
        log.filter("article_id IS NOT NULL")
        .selectExpr(
            f"approx_top_k(article_id, {top_k}, {TRACKED_ARTICLES}) AS top",
            "count(*) AS total_views",
        )
        .selectExpr("inline(top) AS (article_id, estimated_views)", "total_views")
        .filter(F.col("estimated_views") > min_share * F.col("total_views"))
    )
