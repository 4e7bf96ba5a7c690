"""Line deduplication: remove later occurrences of repeated runs of lines.

Each repeated line is encoded as an integer symbol. In the suffix array of these symbols, suffixes
that start with the same run form a contiguous interval whose longest common prefix (LCP) is at
least the run's length. The nested LCP intervals give, for each position, the longest run starting
there that also occurs earlier. A run is removed if its weight is too high for a chance repeat.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.documents import (
    DOC_KEY,
    MISSING_ID,
    NON_BLANK_PATTERN,
    join_findings,
    wrap_with_doc_key,
    let,
    total_span_length,
    unwrap_rows,
)
from shelfwise.llm.lcp_intervals import merge_intervals
from shelfwise.llm.storage import step
from shelfwise.llm.suffix_array import (
    POSITION_COLUMNS,
    rank_suffixes,
    build_suffix_array,
)
from shelfwise.plans.ranking import require_positive


@dataclass(frozen=True)
class LineDedupConfig:
    """Thresholds for removing a repeated run: `min_lines` lines and a total weight of `min_chars`.

    A line's weight is its length after trimming spaces, or 0 if it has no letter or digit. A line
    with a letter or digit that occurs at least `boilerplate_copies` times has weight `min_chars`.
    """

    min_lines: int = 1
    min_chars: int = 20
    boilerplate_copies: int = 10

    def __post_init__(self):
        require_positive(**vars(self))


def remove_repeated_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove runs of lines that occur earlier and meet the `config` thresholds, keeping every row.

    An earlier occurrence has a lower `doc_id` or starts earlier in the same text. Lines are split
    on `\\n` and compared by 128-bit hash. Blank lines are ignored in comparisons and removed only
    inside a run. Adds `n_removed_lines` and `runs`, an array of disjoint `(start, end, source_id)`
    spans in zero-based line numbers, end exclusive. Each run occurs in its source document. The
    first occurrence of a line is always kept.

    Null and empty texts are unchanged, long texts are searched in full, and a fully duplicated text
    becomes empty. Duplicate rows count as one document and get the same result. Different texts
    with the same id, or with no id, are ordered deterministically by hash.
    """
    rows = wrap_with_doc_key(docs)
    rows = join_findings(rows, step(_find_repeated_spans(rows, config)), "left")
    deduplicated = let(
        F.split("row.text", "\n"), lambda lines: _remove_spans(lines, F.col("spans"))
    )
    rows = rows.withColumn("cut", F.when(F.col("spans").isNotNull(), deduplicated))
    runs = F.coalesce("cut.runs", F.array())
    return unwrap_rows(
        rows,
        text=F.coalesce("cut.text", "row.text"),
        n_removed_lines=total_span_length(runs),
        runs=runs,
    )


def find_maximal_repeats(docs: DataFrame, min_lines: int = 2) -> DataFrame:
    """Return `(doc_id, start, lines, copies)` for the first occurrence of each maximal repeat.

    A repeated run is maximal if extending it in either direction would reduce its occurrence count,
    even if it is nested in a longer repeat. Blank lines are not counted, so null and empty texts
    have no runs. Long texts are searched in full, duplicate rows count as one document, and empty
    input returns no rows.
    """
    repeats, _ = merge_intervals(
        _sort_suffixes(wrap_with_doc_key(docs), LineDedupConfig(min_lines))[1]
    )
    return repeats.filter(
        F.col("before").isNull() & (F.col("length") >= min_lines)
    ).selectExpr(
        f"nullif(id, {MISSING_ID}) AS doc_id",
        "place AS start",
        "length AS lines",
        "copies",
    )


def _find_repeated_spans(rows: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return `(*DOC_KEY, spans)` with the sorted spans to remove. They may overlap but never nest."""
    ranked, suffix_array = _sort_suffixes(rows, config)
    matches = merge_intervals(suffix_array)[1].withColumnRenamed("length", "matched")
    with_first_occurrence = join_findings(
        ranked, suffix_array.select("ranks", "first"), on=["ranks"]
    )
    is_duplicate = F.struct(*POSITION_COLUMNS) != F.col("first")
    match_length = F.when(is_duplicate, F.col("remaining")).otherwise(
        F.coalesce("matched", F.lit(0))
    )
    source = F.when(is_duplicate, F.col("first.id")).otherwise(F.col("source"))
    entry = F.struct(
        "place", match_length.alias("lines"), source.alias("source"), "weight", "so_far"
    )

    def build_span(run: Column, index: Column) -> Column:
        previous = F.get("places", index - 1)
        last = F.get("places", index + run.lines - 1)
        is_nested = (previous.place + previous.lines).eqNullSafe(run.place + run.lines)
        meets_min_weight = last.so_far - run.so_far + run.weight >= config.min_chars
        bounds = run.place.alias("start"), (run.place + run.lines).alias("end")
        source_id = F.nullif(run.source, F.lit(MISSING_ID)).alias("source_id")
        should_remove = (run.lines >= config.min_lines) & meets_min_weight & ~is_nested
        return F.when(should_remove, F.struct(*bounds, source_id))

    return (
        join_findings(with_first_occurrence, matches, "left", POSITION_COLUMNS)
        .groupBy(DOC_KEY)
        .agg(F.sort_array(F.collect_list(entry)).alias("places"))
        .select(
            *DOC_KEY, F.array_compact(F.transform("places", build_span)).alias("spans")
        )
        .filter("size(spans) > 0")
    )


def _sort_suffixes(
    rows: DataFrame, config: LineDedupConfig
) -> tuple[DataFrame, DataFrame]:
    ranked = rank_suffixes(_build_suffixes(rows, config))
    same_predecessor = F.expr("count(before) = count(*) AND min(before) = max(before)")
    return ranked, step(
        build_suffix_array(
            ranked, F.when(same_predecessor, F.min("before")).alias("before")
        )
    )


def _build_suffixes(rows: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Build the input for `rank_suffixes`.

    Includes the preceding symbol (`before`), the line's `weight` and its running total (`so_far`).
    A line that occurs only once cannot be part of a repeat, so it ends a sequence and is dropped.
    """

    def fingerprint_line(line: Column) -> Column:
        chars = F.when(line.rlike(r"[\p{L}\p{N}]"), F.length(F.trim(line))).otherwise(0)
        hashes = (F.xxhash64(F.lit(name), line).alias(name) for name in hash_columns)
        return F.struct(*hashes, chars.alias("chars"))

    hash_columns = ["high", "low"]
    lines = F.transform(
        F.filter(F.split("row.text", "\n"), _has_text), fingerprint_line
    )
    texts = step(rows.select(*DOC_KEY, lines.alias("lines")).dropDuplicates(DOC_KEY))
    lines = texts.select(*DOC_KEY, F.posexplode("lines").alias("place", "line")).select(
        "*", "line.*"
    )
    repeated = step(lines.groupBy(*hash_columns, "chars").count().filter("count > 1"))
    is_boilerplate = (F.col("count") >= config.boilerplate_copies) & (
        F.col("chars") > 0
    )
    symbols = repeated.sort(hash_columns).select(
        *hash_columns,
        F.monotonically_increasing_id().alias("symbol"),
        F.when(is_boilerplate, config.min_chars)
        .otherwise(F.col("chars"))
        .alias("weight"),
    )

    doc_window = Window.partitionBy(*DOC_KEY).orderBy("place")
    sequence_window = Window.partitionBy(*DOC_KEY, "sequence")
    return (
        join_findings(
            lines.select(*POSITION_COLUMNS, *hash_columns),
            step(symbols),
            on=hash_columns,
        )
        .withColumn("sequence", F.col("place") - F.row_number().over(doc_window))
        .select(
            *POSITION_COLUMNS,
            "symbol",
            "weight",
            F.count("*").over(sequence_window).alias("length"),
            (F.max("place").over(sequence_window) - F.col("place") + 1).alias(
                "remaining"
            ),
            F.lag("symbol").over(sequence_window.orderBy("place")).alias("before"),
            F.sum("weight").over(sequence_window.orderBy("place")).alias("so_far"),
        )
        .filter(F.col("length") >= config.min_lines)
    )


def _remove_spans(lines: Column, spans: Column) -> Column:
    """Remove `spans`, which index only non-blank lines, and return a `(text, runs)` struct."""

    def to_line_ranges(line_numbers: Column) -> Column:
        def remap_span(span: Column, index: Column) -> Column:
            end, previous_end = (
                line_numbers[s.end - 1] + 1 for s in (span, F.get(spans, index - 1))
            )
            start = F.greatest(line_numbers[span.start], previous_end)
            return span.withField("start", start.cast("long")).withField(
                "end", end.cast("long")
            )

        return F.transform(spans, remap_span)

    def drop_runs(runs: Column) -> Column:
        retained_slices = F.zip_with(
            F.array_prepend(runs.end, 0),
            F.array_append(runs.start, F.size(lines).cast("long")),
            lambda start, end: F.slice(lines, start + 1, end - start),
        )
        return F.struct(
            F.concat_ws("\n", F.flatten(retained_slices)).alias("text"),
            runs.alias("runs"),
        )

    line_numbers = F.array_compact(
        F.transform(lines, lambda line, index: F.when(_has_text(line), index))
    )
    return let(let(line_numbers, to_line_ranges), drop_runs)


def _has_text(line: Column) -> Column:
    return line.rlike(NON_BLANK_PATTERN)
