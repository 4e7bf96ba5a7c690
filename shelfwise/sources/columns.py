"""Normalize a view log's schema so that operators can rely on column names and types."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

# Index columns that DataFrame libraries leave in their exports. Matched case-sensitively.
INDEX_COLUMNS = ("Unnamed: 0", "Unnamed: 1", "index")
# Names that Spark's CSV reader assigns to the first two columns when their headers are empty.
UNNAMED_SPARK_COLUMNS = ("_c0", "_c1")


def normalize_log(table: DataFrame) -> DataFrame:
    """Ensure a view log has `user_id`, a string `article_id` and `title`, keeping other data columns.

    Raises `ValueError` if no user or article column can be resolved.
    """
    return (
        table.transform(drop_index_columns)
        .transform(lowercase_columns)
        .transform(resolve_user_column)
        .transform(resolve_article_column)
        .transform(cast_article_id)
        .transform(default_title)
    )


def drop_index_columns(table: DataFrame) -> DataFrame:
    """Drop leftover index columns. Unlike `DataFrame.drop`, this is case-sensitive."""
    aliases = {f"_{position}": name for position, name in enumerate(table.columns)}
    index_cols = INDEX_COLUMNS + UNNAMED_SPARK_COLUMNS
    selected = {
        alias: name for alias, name in aliases.items() if name not in index_cols
    }
    return (
        table
        if selected == aliases
        else table.toDF(*aliases).select(*selected).toDF(*selected.values())
    )


def lowercase_columns(table: DataFrame) -> DataFrame:
    """Lowercase all column names, raising `ValueError` if any of them collide."""
    names = [name.lower() for name in table.columns]
    if len(set(names)) < len(names):
        raise ValueError(f"column names repeat when lower-cased: {table.columns}")
    return table.toDF(*names)


def resolve_user_column(table: DataFrame) -> DataFrame:
    """Fall back to `email` if the `user_id` column is missing."""
    if "user_id" in table.columns:
        return table
    if "email" not in table.columns:
        raise ValueError(
            f"the log has no user column (user_id or email) among {table.columns}"
        )
    return table.withColumn("user_id", F.col("email"))


def resolve_article_column(table: DataFrame) -> DataFrame:
    """If `article_id` is missing, rename the first column with `article` in its name to it."""
    names = [name for name in table.columns if "article" in name]
    if not names:
        raise ValueError(f"the log has no article column among {table.columns}")
    return (
        table
        if "article_id" in names
        else table.withColumnRenamed(names[0], "article_id")
    )


def cast_article_id(table: DataFrame) -> DataFrame:
    """Cast `article_id` to string. Integral floats keep `.0` and avoid scientific notation."""
    article_id = F.col("article_id")
    id_string = article_id.cast("string")
    if isinstance(table.schema["article_id"].dataType, (DoubleType, FloatType)):
        decimal_string = F.when(
            article_id % 1 == 0, article_id.try_cast("decimal(38, 1)").cast("string")
        )
        id_string = F.when(~F.isnan(article_id), F.coalesce(decimal_string, id_string))
    return table.withColumn("article_id", id_string)


def default_title(table: DataFrame) -> DataFrame:
    """Add a null `title` column if the log has none."""
    if "title" in table.columns:
        return table
    return table.withColumn("title", F.lit(None).cast("string"))
