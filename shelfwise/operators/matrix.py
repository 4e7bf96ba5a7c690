"""The binary user-article matrix, stored as a table of its non-zero cells ("pairs")."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.plans.joins import skew_safe_join
from shelfwise.plans.lineage import materialize
from shelfwise.plans.ranking import with_row_number

PAIR_COLUMNS = ["user_id", "article_id"]


def distinct_pairs(log: DataFrame) -> DataFrame:
    """The distinct `(user_id, article_id)` with neither null."""
    return (
        log.filter("user_id IS NOT NULL AND article_id IS NOT NULL")
        .select(*PAIR_COLUMNS)
        .distinct()
    )


def known_users(views: DataFrame) -> DataFrame:
    """Return distinct non-null `user_id` values."""
    return views.filter("user_id IS NOT NULL").select("user_id").distinct()


def new_users(views: DataFrame, log: DataFrame) -> DataFrame:
    """Return the users in `views` who have no article reads in `log`."""
    readers = known_users(log.filter("article_id IS NOT NULL"))
    return known_users(views).join(readers, "user_id", "left_anti")


def pair_counts(pairs: DataFrame, key: str, count_col: str) -> DataFrame:
    """Count the pairs per user or article."""
    return pairs.groupBy(key).agg(F.count("*").alias(count_col))


def with_pair_count(pairs: DataFrame, key: str, count_col: str) -> DataFrame:
    """Join `pair_counts` to each pair. A window would send all rows of a hot key to one task."""
    return skew_safe_join(pairs, pair_counts(pairs, key, count_col), key).select(
        *pairs.columns, count_col
    )


def build_axis_index(pairs: DataFrame, key: str, index_col: str) -> DataFrame:
    """Assign each distinct user or article a 0-based `index_col`, ordered by id."""
    numbered = with_row_number(pairs.select(key).distinct(), [], [key], index_col)
    return numbered.withColumn(index_col, F.col(index_col) - 1)


def indexed_cells(pairs: DataFrame) -> DataFrame:
    """Add 0-based row and column indices to each cell, with users and articles ordered by id."""
    cells = pairs
    for key, index_col in (("user_id", "user_index"), ("article_id", "article_index")):
        cells = cells.join(build_axis_index(pairs, key, index_col), key)
    return cells.select(*PAIR_COLUMNS, "user_index", "article_index")


def matrix_shape(cells: DataFrame) -> DataFrame:
    """Return one row with the `users`, `articles` and `cells` counts of an indexed matrix."""
    return cells.selectExpr(
        "coalesce(max(user_index) + 1, 0) AS users",
        "coalesce(max(article_index) + 1, 0) AS articles",
        "count(*) AS cells",
    )


def wide_matrix(pairs: DataFrame, article_ids: list[str]) -> DataFrame:
    """Pivot to one row per user with a 0/1 column for each of the given articles."""
    indicators = (
        F.max((F.col("article_id") == article_id).cast("int")).alias(article_id)
        for article_id in article_ids
    )
    return pairs.groupBy("user_id").agg(*indicators)


def vector_rows(pairs: DataFrame, article_index: DataFrame) -> DataFrame:
    """Return `(user_id, cells)`, encoding each user's row as a binary MLlib vector.

    `article_index` comes from `build_axis_index`. The vectors are sparse, so their storage does not
    grow with the width of the matrix.
    """
    indices = F.sort_array(F.collect_list(F.col("article_index").cast("int")))
    vector_struct = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(article_index.count()).cast("int").alias("size"),
        indices.alias("indices"),
        F.array_repeat(F.lit(1.0), F.size(indices)).alias("values"),
    )
    rows = (
        pairs.join(article_index, "article_id")
        .groupBy("user_id")
        .agg(vector_struct.alias("cells"))
    )
    # No built-in function creates a sparse vector, but Spark can read this struct as a VectorUDT.
    return materialize(
        rows, schema=rows.select("user_id").schema.add("cells", VectorUDT())
    )


def decode_vector_rows(rows: DataFrame, article_index: DataFrame) -> DataFrame:
    """Decode `vector_rows` into `(user_id, width, ones, article_ids)`.

    `ones` holds the non-zero indices and `article_ids` the corresponding ids.
    """
    vector = F.unwrap_udt("cells")
    width = vector["size"].cast("long")
    nonzero_index = F.explode(vector["indices"].cast("array<long>"))
    nonzero_cells = rows.select(
        "user_id", width.alias("width"), nonzero_index.alias("article_index")
    )
    sorted_cells = F.sort_array(F.collect_list(F.struct("article_index", "article_id")))
    return (
        nonzero_cells.join(article_index, "article_index")
        .groupBy("user_id", "width")
        .agg(
            sorted_cells["article_index"].alias("ones"),
            sorted_cells["article_id"].alias("article_ids"),
        )
    )


def reading_histories(pairs: DataFrame) -> DataFrame:
    """Return `(user_id, position, article_id)`, numbering each user's articles in id order."""
    histories = with_row_number(pairs, ["user_id"], ["article_id"], "position")
    return histories.select("user_id", F.col("position").cast("int"), "article_id")


def assign_email_keys(log: DataFrame) -> DataFrame:
    """Return `(email, user_key, first_seq)`, with 1-based surrogate keys in first-seen order."""
    emails = (
        log.filter("email IS NOT NULL")
        .groupBy("email")
        .agg(F.min("seq").alias("first_seq"))
    )
    keys = with_row_number(emails, [], ["first_seq"], "user_key")
    return keys.select("email", "user_key", "first_seq")


def key_by_email(log: DataFrame, email_keys: DataFrame) -> DataFrame:
    """Replace `user_id` with the surrogate key for each row's `email`."""
    keys = email_keys.select("email", F.col("user_key").alias("user_id"))
    return log.drop("user_id").join(keys, "email", "left")
