"""Jobs that build the user-article matrix and analyze its structure."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import graph, matrix
from shelfwise.operators.catalog import with_titles
from shelfwise.plans.lineage import frees_steps, materialize
from shelfwise.sources.store import Store
from shelfwise.sources.tables import read_log

logger = logging.getLogger(__name__)


def read_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log's distinct user-article pairs and materialize them for reuse."""
    return materialize(matrix.distinct_pairs(read_log(spark, data_dir)))


def email_mapper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each email address a surrogate key that stays stable as the log grows."""
    return matrix.assign_email_keys(read_log(spark, data_dir))


def user_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's reading history: distinct articles in id order, with titles."""
    log_df = read_log(spark, data_dir)
    return with_titles(matrix.reading_histories(matrix.distinct_pairs(log_df)), log_df)


@frees_steps
def user_item_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the non-zero matrix cells with their row and column indices, and log the shape."""
    store = Store(spark, output_dir)
    cells_df = store.table("matrix_cells").replace(
        matrix.indexed_cells(read_pairs(spark, data_dir))
    )
    shape = store.table("matrix_shape").replace(matrix.matrix_shape(cells_df)).first()
    logger.info("the matrix has %d rows and %d columns", shape.users, shape.articles)
    return cells_df


@frees_steps
def wide_matrix_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a full-width binary vector per user and the column labels, then return them decoded."""
    store = Store(spark, output_dir)
    pairs_df = read_pairs(spark, data_dir)
    labels_df = materialize(
        matrix.build_axis_index(pairs_df, "article_id", "article_index")
    )
    store.replace_together(
        wide_matrix=matrix.vector_rows(pairs_df, labels_df), column_labels=labels_df
    )
    return matrix.decode_vector_rows(
        *store.read_together("wide_matrix", "column_labels")
    )


def audience_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find disjoint audiences: the connected components of the user-article graph."""
    return graph.audience_components(read_pairs(spark, data_dir))


def dense_core_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs in the 2-core, where every user and article has at least two pairs."""
    return graph.two_core(read_pairs(spark, data_dir))
