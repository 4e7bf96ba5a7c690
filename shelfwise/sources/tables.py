"""Batch and streaming readers for input tables, stored as `NAME.parquet` in a data folder."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.value_types import as_type
from shelfwise.plans.lineage import materialize
from shelfwise.plans.ranking import with_row_number
from shelfwise.sources.columns import normalize_log, resolve_user_column
from shelfwise.sources.csv_files import assemble_records, read_lines
from shelfwise.sources.exports import (
    ambiguous_records,
    check_headers,
    classify_records,
    loaded_views,
)
from shelfwise.sources.files import hadoop_path
from shelfwise.sources.typed_exports import DeclaredTypes, types_across_files

logger = logging.getLogger(__name__)

STREAM_SCHEMAS = {
    "view_feed": (
        "seq bigint, user_id bigint, email string, article_id string, title string, "
        "viewed_at timestamp_ntz"
    ),
    "user_requests": "request_id bigint, user_id bigint, top_n int, requested_at timestamp_ntz",
}
EMAIL_FEED_SCHEMA = STREAM_SCHEMAS["view_feed"].replace("user_id bigint, ", "")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir` without transforming it."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `interactions` view log from `data_dir` and normalize its schema."""
    return read_parquet_log(spark, f"{data_dir}/interactions.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None, **options
) -> DataFrame:
    """Read a table from `data_dir` as a file stream. `options` are passed to the file source."""
    reader = spark.readStream.schema(schema or STREAM_SCHEMAS[name]).options(**options)
    location = f"{data_dir}/{name}.parquet"
    file_system, path = hadoop_path(spark, location)
    # The file source requires a folder or a glob, so match a single file with a glob.
    return reader.parquet(
        location if file_system.isDirectory(path) else f"{location[:-1]}[t]"
    )


def stream_email_feed(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Stream a `view_feed` that identifies users only by `email`, using it as `user_id`."""
    feed = stream_table(spark, data_dir, "view_feed", EMAIL_FEED_SCHEMA, **options)
    return resolve_user_column(feed)


def read_parquet_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet view log, deriving `seq` from the file path and row index if it is missing."""
    df = spark.read.parquet(path)
    if "seq" not in map(str.lower, df.columns):
        df = df.withColumn(
            "seq", F.struct("_metadata.file_path", "_metadata.row_index")
        )
    return normalize_log(df)


def read_csv_log(
    spark: SparkSession, path: str, types: DeclaredTypes | None = None
) -> DataFrame:
    """Read a view log from a CSV file or folder, numbering the views in `seq`.

    User ids are cast to long if all of them are integers. Malformed records are dropped with a
    warning, ambiguous records also log a warning, and an invalid header raises `ValueError`.

    Extra columns come last and are null for files that lack them; one called `seq` is renamed to
    `original_seq`. Each uses the SQL type given in `types`, or one inferred from all its values.
    """
    records = assemble_records(read_lines(spark, path))
    headers = materialize(check_headers(records))
    if headers.isEmpty():
        raise ValueError(f"{path} holds no CSV header")
    if rejected := headers.filter("status != 'ok'").first():
        raise ValueError(
            f"cannot load {rejected.file_name}: {rejected.status.replace('_', ' ')}"
        )
    ambiguous = ambiguous_records(records)
    if num_ambiguous := ambiguous.count():
        logger.warning(
            "%d records of %s are ambiguous, like %s",
            num_ambiguous,
            path,
            ambiguous.first(),
        )

    classified = materialize(classify_records(records, headers))
    numeric_user_id = F.regexp_extract("user_id", r"\A(-?[0-9]+)(\.0)?\z", 1).try_cast(
        "long"
    )
    num_loaded, num_malformed, num_non_numeric_ids = classified.agg(
        *(
            F.count_if(F.col("outcome") == outcome)
            for outcome in ("loaded", "quarantined")
        ),
        F.count("user_id") - F.count(numeric_user_id),
    ).first()
    if num_malformed:
        logger.warning("left out %d malformed records of %s", num_malformed, path)

    views = loaded_views(classified)
    column_types = dict(types_across_files(views, num_loaded, types or {}).collect())
    extra_cols = (
        headers.selectExpr("explode(array_remove(names, article_column))")
        .dropna()
        .distinct()
    )
    extra_cols = {name for (name,) in extra_cols.collect()} - {
        "user_id",
        "email",
        "title",
        "viewed_at",
    }

    def cast_extra_column(name: str) -> Column:
        value = as_type(
            F.col("extra_columns")[name], column_types.get(name, "string"), F.lit(name)
        )
        return value.alias("original_seq" if name == "seq" else name)

    return with_row_number(views, [], ["file_name", "record_no"], "seq").select(
        "seq",
        (F.col("user_id") if num_non_numeric_ids else numeric_user_id).alias("user_id"),
        "email",
        "article_id",
        "title",
        F.col("viewed_at").try_cast("timestamp_ntz"),
        *map(cast_extra_column, sorted(extra_cols)),
    )
