"""Helpers for passing input rows through operators and working with the spans they annotate."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Document key: `id` defines the corpus order and `digest` distinguishes documents sharing an id.
DOC_KEY = ["id", "digest"]
MISSING_ID = 2**63 - 1
NON_BLANK_PATTERN = r"[^\x20\x09-\x0D]"


def wrap_rows(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Wrap each row in a `row` struct to avoid name collisions with `extra_columns`."""
    return rows.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in extra_columns.items())
    )


def wrap_with_doc_key(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Wrap documents with `wrap_rows` and add the `DOC_KEY` columns."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(MISSING_ID))
    return wrap_rows(docs, id=doc_id, digest=F.xxhash64("text"), **extra_columns)


def join_findings(
    rows: DataFrame, findings: DataFrame, how: str = "inner", on: list[str] = DOC_KEY
) -> DataFrame:
    """Join keyed rows to their findings, using a sort-merge join regardless of data size.

    Findings grow with the corpus, and compress so well that Spark would underestimate their size
    and broadcast them even when they are far too large.
    """
    return rows.join(findings.hint("merge"), on, how)


def unwrap_rows(rows: DataFrame, **result_columns: Column) -> DataFrame:
    """Expand the `row` struct into columns, replacing or appending `result_columns` by name."""
    row = F.col("row")
    for name, value in result_columns.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once where Spark would do so per array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def merge_document_spans(spans: DataFrame, min_length: int = 1) -> DataFrame:
    """Merge each document's `(start, end, source)` rows into one sorted array.

    Returns `(*DOC_KEY, spans)`. Adjacent or overlapping spans are merged, with their minimum source
    as `source_id`. Merged spans shorter than `min_length` are dropped.
    """
    ordered_window = Window.partitionBy(*DOC_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    group_start = F.when(
        prev_max_end.isNull() | (prev_max_end < F.col("start")), F.col("start")
    )
    return (
        spans.withColumn("opening", group_start)
        .withColumn("opening", F.max("opening").over(ordered_window))
        .groupBy(*DOC_KEY, F.col("opening").alias("start"))
        .agg(F.max("end").alias("end"), F.min("source").alias("source"))
        .filter(F.col("end") - F.col("start") >= min_length)
        .withColumn("source_id", F.nullif("source", F.lit(MISSING_ID)))
        .groupBy(*DOC_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end", "source_id"))).alias(
                "spans"
            )
        )
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of an array of `(start, end)` spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
