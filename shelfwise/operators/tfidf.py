"""L2-normalised TF-IDF vectors of titles.

A vector is stored in three columns: its ascending `terms` (vocabulary ids), their `raw` weights and
the L2 norm of those weights, `length`. Term counts are first divided by the title's minimum count,
so titles with proportional counts, which have the same direction, have identical column values.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.arrays import SparseRows, flat
from shelfwise.functions.text import extract_terms
from shelfwise.plans.lineage import materialize
from shelfwise.plans.ranking import top_n_per_group

VOCABULARY_SIZE = 5000
VECTOR_COLUMNS = ["terms", "raw", "length"]
# Weights quantised to this step sum exactly in any order, so a fit does not depend on partitioning.
WEIGHT_GRID = 2.0**-24


@dataclass(frozen=True)
class TitleSpace:
    """A catalogue, the vocabulary fitted on it and the vector of each of its articles."""

    catalog: DataFrame
    articles: int
    vocabulary: DataFrame
    vectors: DataFrame


def term_counts(titles: DataFrame, stop_words: DataFrame) -> DataFrame:
    """`(article_id, term, term_count)` of `(article_id, title)`, less the stop words (`word`)."""
    return (
        titles.select("article_id", F.explode(extract_terms("title")).alias("term"))
        .join(stop_words.select(F.col("word").alias("term")), "term", "left_anti")
        .groupBy("article_id", "term")
        .agg(F.count("*").alias("term_count"))
    )


def choose_vocabulary(
    counts: DataFrame, num_documents: int, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return `(term_id, term, total_count, doc_count, idf)` for the most frequent terms.

    The IDF is smoothed.
    """
    totals = counts.groupBy("term").agg(
        F.sum("term_count").alias("total_count"), F.count("*").alias("doc_count")
    )
    idf = F.log((1 + num_documents) / (1 + F.col("doc_count"))) + 1
    return top_n_per_group(totals, [], [F.desc("total_count"), "term"], size).select(
        (F.col("rank") - 1).alias("term_id"), *totals.columns, idf.alias("idf")
    )


def vectorize(titles: DataFrame, counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return `article_id` and `VECTOR_COLUMNS` for every title.

    Titles with no vocabulary terms get a zero vector.
    """
    entries = F.sort_array(
        F.collect_list(F.struct("term_id", "term_count", "idf"))
    ).alias("cells")
    article_terms = (
        counts.join(vocabulary, "term")
        .groupBy("article_id")
        .agg(entries, F.min("term_count"))
    )
    return (
        titles.join(
            article_terms.toDF("article_id", "cells", "lowest"), "article_id", "left"
        )
        .selectExpr(
            "article_id",
            "coalesce(cells.term_id, array()) AS terms",
            "coalesce(transform(cells, c -> c.term_count / lowest * c.idf), array()) AS raw",
        )
        .withColumn(
            "length",
            F.expr("sqrt(aggregate(sort_array(raw), 0D, (s, w) -> s + w * w))"),
        )
    )


def fit_title_space(
    catalog: DataFrame, stop_words: DataFrame, size: int = VOCABULARY_SIZE
) -> TitleSpace:
    """Fit the vocabulary on `(article_id, title)` and vectorise the same titles."""
    catalog = materialize(catalog)
    num_articles = catalog.count()
    counts = materialize(term_counts(catalog, stop_words))
    vocabulary = materialize(choose_vocabulary(counts, num_articles, size))
    vectors = materialize(vectorize(catalog, counts, vocabulary))
    return TitleSpace(catalog, num_articles, vocabulary, vectors)


def term_weights(space: TitleSpace) -> DataFrame:
    """Return the vectors in long format: `(article_id, term, weight)`."""
    entries = space.vectors.selectExpr(
        "article_id",
        "length",
        "inline(arrays_zip(terms, raw)) AS (term_id, raw_weight)",
    )
    with_terms = entries.join(space.vocabulary, "term_id")
    return with_terms.selectExpr("article_id", "term", "raw_weight / length AS weight")


def distinct_vectors(vectors: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate vectors per `keys`, keeping the lowest `article_id` and a count in `copies`."""
    return vectors.groupBy(*keys, *VECTOR_COLUMNS).agg(
        F.min("article_id").alias("article_id"), F.count("*").alias("copies")
    )


def unit_rows(
    batch: pa.Table | pa.RecordBatch, step: float | None = None
) -> SparseRows:
    """Convert a batch to L2-normalised sparse rows, optionally rounded to multiples of `step`."""
    lengths = pc.list_value_length(batch["terms"]).to_numpy()
    weights = flat(batch["raw"]) / np.repeat(batch["length"].to_numpy(), lengths)
    if step:
        weights = np.rint(weights / step) * step
    return SparseRows(lengths, flat(batch["terms"]), weights)


def cosine_matrix(queries: pa.Table, targets: pa.Table) -> np.ndarray:
    """Compute the pairwise cosine similarities between queries and targets."""
    query_rows = unit_rows(queries)
    target_rows = unit_rows(targets)
    shared_terms = np.intersect1d(query_rows.columns, target_rows.columns)

    def index_terms(terms: np.ndarray) -> np.ndarray:
        return np.where(
            np.isin(terms, shared_terms),
            shared_terms.searchsorted(terms),
            len(shared_terms),
        )

    by_term = np.zeros((len(shared_terms) + 1, len(target_rows)))
    by_term[index_terms(target_rows.columns), target_rows.rows] = target_rows.values
    by_term[-1] = 0
    return (
        SparseRows(
            query_rows.lengths, index_terms(query_rows.columns), query_rows.values
        )
        @ by_term
    )


def quantized_rows(batch: pa.Table | pa.RecordBatch) -> SparseRows:
    """Return `unit_rows` quantised to multiples of `WEIGHT_GRID`."""
    return unit_rows(batch, WEIGHT_GRID)
