"""Content-based jobs that use article titles as features."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.jobs.matrix import read_pairs
from shelfwise.operators import audiences, collaborative, content, silhouette, tfidf
from shelfwise.operators.catalog import article_catalog, find_uncatalogued_articles
from shelfwise.operators.requests import check_requests
from shelfwise.operators.title_search import closest_titles
from shelfwise.plans.concurrency import run_concurrently
from shelfwise.plans.lineage import materialize
from shelfwise.sources.tables import read_log, read_table


def read_title_space(spark: SparkSession, data_dir: str) -> tfidf.TitleSpace:
    """Build the article catalog from the log and fit its vocabulary and TF-IDF title vectors."""
    catalog = article_catalog(read_log(spark, data_dir))
    return tfidf.fit_title_space(catalog, read_table(spark, data_dir, "stop_words"))


def title_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each term in each catalog title."""
    catalog = article_catalog(read_log(spark, data_dir))
    return tfidf.term_counts(catalog, read_table(spark, data_dir, "stop_words"))


def title_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5,000 most frequent title terms with their inverse document frequency."""
    catalog = materialize(article_catalog(read_log(spark, data_dir)))
    counts = tfidf.term_counts(catalog, read_table(spark, data_dir, "stop_words"))
    return tfidf.choose_vocabulary(counts, catalog.count()).drop("term_id")


def title_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the L2-normalized TF-IDF weight of each vocabulary term in each title."""
    return tfidf.term_weights(read_title_space(spark, data_dir))


def category_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact silhouette scores of the title vectors by editorial category."""
    return silhouette.silhouette_by_label(
        _read_categorized_vectors(spark, data_dir), "category"
    )


def approx_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate `category_silhouette` from a sample large enough to meet the error bounds."""
    return silhouette.estimate_silhouettes(
        _read_categorized_vectors(spark, data_dir), "category"
    )


def similar_articles_on_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most similar titles in the same category for each article request."""
    valid_requests, _ = check_requests(read_table(spark, data_dir, "article_requests"))
    recs = content.answer_requests(
        _read_categorized_vectors(spark, data_dir), valid_requests, "category"
    )
    return recs.select("request_id", "rank", "article_id", "similar_id", "cosine")


def new_article_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most similar catalog titles for articles that have no title in the log yet."""
    space = read_title_space(spark, data_dir)
    return closest_titles(
        _vectorize_new_articles(spark, data_dir, space), space.vectors
    )


def new_article_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten users whose reading history best matches each new article's headline."""
    space, pairs = run_concurrently(
        spark,
        lambda: read_title_space(spark, data_dir),
        lambda: read_pairs(spark, data_dir),
    )
    return audiences.recommend_readers(
        _vectorize_new_articles(spark, data_dir, space), space.vectors, pairs
    )


def approx_title_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar titles across the catalog, pruning only those that cannot reach the top k."""
    vectors = read_title_space(spark, data_dir).vectors
    return closest_titles(vectors, vectors)


def content_user_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend unread articles by title similarity to each user's reading history."""
    return content.recommend(
        read_title_space(spark, data_dir).vectors, read_pairs(spark, data_dir)
    )


def blended_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend content-based and popularity rankings, so cold-start users also get ten articles."""
    pairs = read_pairs(spark, data_dir)
    content_recs = content.recommend(read_title_space(spark, data_dir).vectors, pairs)
    return content.blend_with_popular(content_recs, read_log(spark, data_dir), pairs)


def rec_list_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute intra-list title similarity of each user's collaborative recommendations.

    Lower values indicate a more diverse list.
    """
    recs, space = run_concurrently(
        spark,
        lambda: collaborative.recommend(read_log(spark, data_dir)),
        lambda: read_title_space(spark, data_dir),
    )
    return content.list_diversity(recs, space.vectors)


def _vectorize_new_articles(
    spark: SparkSession, data_dir: str, space: tfidf.TitleSpace
) -> DataFrame:
    new_articles = find_uncatalogued_articles(
        read_table(spark, data_dir, "platform_articles"), space.catalog
    )
    counts = tfidf.term_counts(new_articles, read_table(spark, data_dir, "stop_words"))
    return materialize(tfidf.vectorize(new_articles, counts, space.vocabulary))


def _read_categorized_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    platform_articles = read_table(spark, data_dir, "platform_articles")
    return content.with_categories(
        read_title_space(spark, data_dir).vectors, platform_articles
    )
