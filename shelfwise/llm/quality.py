"""Quality filters with per-stratum cutoffs calibrated to bound the false rejection rate.

Each rule divides a text metric by a conventional threshold, and a document's score is the largest
of these ratios. Calibration follows "learn then test" (Angelopoulos et al., 2021): every cutoff on
a fixed grid is a hypothesis "this rejects too many good documents", tested with an exact binomial
test on labelled documents. Only built-in Spark SQL functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.binomial import binomial_cdf, clopper_pearson_upper_bound
from shelfwise.llm.documents import (
    DOC_KEY,
    MISSING_ID,
    NON_BLANK_PATTERN,
    join_findings,
    wrap_with_doc_key,
    let,
    unwrap_rows,
)
from shelfwise.llm.storage import step
from shelfwise.plans.ranking import top_n_per_group

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3

# Rule name: (numerator, denominator, conventional threshold for their ratio).
RULES = {
    "symbols": ("n_symbols", "n_words", 0.1),
    "capitals": ("n_capitals", "word_chars", 0.2),
    "non_letters": ("n_non_letters", "word_chars", 0.2),
    "duplicate_lines": ("n_dup_lines", "n_lines", 0.3),
    "repeated_words": ("n_repeat_words", "n_words", 0.3),
    "long_words": ("word_chars", "n_words", 10.0),
    "short_words": ("n_words", "word_chars", 1 / 3),
}
# Geometric grid from 0.25x to 8x the conventional thresholds.
CUTOFFS = [2 ** (i / 4) for i in range(-8, 13)]


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Add the `compute_quality_metrics` columns, the stratum's `cutoff` and `kept` to every row.

    A document is rejected if `base_failed`, or if its `score` is strictly above the cutoff from
    `calibrate`. A stratum with too few labels has a null cutoff, so only the base rules apply. Null
    is treated as a separate stratum. Null and empty texts have no words and fail the base rules,
    long texts are not truncated, and duplicate rows get the same result.
    """
    metrics = step(compute_quality_metrics(docs, stratum))
    cutoffs = step(calibrate(metrics, labels, risk, confidence))
    cutoffs = cutoffs.selectExpr("stratum AS calibrated", "cutoff")
    results = (
        metrics.join(cutoffs, F.expr("stratum <=> calibrated"), "left")
        .drop("calibrated")
        .withColumn(
            "kept", F.expr("NOT base_failed AND coalesce(score <= cutoff, true)")
        )
        .withColumn("stratum", F.struct("stratum"))
    )
    join_keys = [*DOC_KEY, "stratum"]
    rows = wrap_with_doc_key(docs, stratum=F.struct(F.col(stratum).alias("stratum")))
    rows = join_findings(rows, results, on=join_keys)
    return unwrap_rows(
        rows, **{name: F.col(name) for name in results.drop(*join_keys).columns}
    )


def compute_quality_metrics(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return one row per document and `stratum` with `DOC_KEY`, counts, `score` and `base_failed`.

    Words are split on ASCII whitespace and lines on `\\n`; blank lines are ignored.
    `n_repeat_words` counts the words covered by a trigram that occurs more than once. `worst_rule`
    is the rule that determines the score.
    """
    rows = wrap_with_doc_key(docs, stratum=F.col(stratum))
    text = F.coalesce("row.text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(f"{NON_BLANK_PATTERN}+"), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NON_BLANK_PATTERN))

    def build_counts(words: Column, lines: Column) -> Column:
        count_exprs = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\x20\x09-\x0D\p{M}]")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in count_exprs.items())
        )

    counts = let(
        words, lambda words: let(lines, lambda lines: build_counts(words, lines))
    )
    ratios = (
        F.struct(
            (F.try_divide(numerator, denominator) / threshold).alias("score"),
            F.lit(rule).alias("rule"),
        )
        for rule, (numerator, denominator, threshold) in RULES.items()
    )
    worst = F.greatest(*ratios)
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return (
        rows.select(*DOC_KEY, "stratum", F.inline(F.array(counts)))
        .distinct()
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive)
        .withColumn("score", F.coalesce(worst.score, F.lit(0.0)))
        .withColumn("worst_rule", F.when(F.col("n_words") > 0, worst.rule))
    )


def calibrate(
    metrics: DataFrame, labels: DataFrame, risk: float = 0.05, confidence: float = 0.95
) -> DataFrame:
    """Select a score cutoff for each stratum.

    Returns `(stratum, cutoff, good, good_rejected, bad, bad_kept, p_value, risk_bound)`.

    With probability `confidence`, simultaneously for all strata, the cutoff rejects at most a
    fraction `risk` of the good documents that pass the base rules. This assumes that `labels
    (doc_id, quality)` are an independent random sample that was not used to choose the rules.

    The significance level is split evenly across strata (Bonferroni). Within a stratum, a stricter
    cutoff never has a lower p-value, so the grid is a fixed-sequence test and needs no further
    correction. The passing cutoff with the fewest misclassifications is selected, with ties going
    to the most lenient. Strata with no passing cutoff are omitted. Null labels are ignored, and a
    document with conflicting labels counts as good.
    """
    if not (0 < risk < 1 and 0.5 < confidence < 1):
        raise ValueError(
            "risk must lie between 0 and 1, and confidence between 0.5 and 1"
        )
    doc_labels = (
        labels.filter(F.col("quality").isNotNull() & (F.col("doc_id") != MISSING_ID))
        .groupBy(F.col("doc_id").alias("id"))
        .agg(F.bool_or(F.col("quality") > 0).alias("is_good"))
    )
    confusion_counts = step(
        metrics.filter("NOT base_failed")
        .join(doc_labels, "id")
        .withColumn("cutoff", F.explode(F.lit(CUTOFFS)))
        .groupBy("stratum", "cutoff")
        .agg(
            F.expr("count_if(is_good) AS good"),
            F.expr("count_if(is_good AND score > cutoff) AS good_rejected"),
            F.expr("count_if(NOT is_good) AS bad"),
            F.expr("count_if(NOT is_good AND score <= cutoff) AS bad_kept"),
        )
        .filter("good > 0")
    )
    alpha = (1 - confidence) / max(confusion_counts.count() // len(CUTOFFS), 1)

    n_rejected = F.col("good_rejected")
    n_good = F.col("good")
    # Above the mean the CDF exceeds 0.5, so it cannot be significant at any allowed alpha.
    tail_prob = F.when(
        n_rejected <= n_good * risk, binomial_cdf(n_rejected, n_good, F.lit(risk))
    ).otherwise(1.0)
    cutoff_window = Window.partitionBy("stratum").orderBy(F.desc("cutoff"))
    tested = confusion_counts.withColumn(
        "p_value", F.max(tail_prob).over(cutoff_window)
    )
    n_errors = n_rejected + F.col("bad_kept")
    passed = tested.filter(F.col("p_value") <= alpha)
    best = top_n_per_group(passed, ["stratum"], [n_errors, F.desc("cutoff")], 1).drop(
        "rank"
    )
    return best.withColumn(
        "risk_bound", clopper_pearson_upper_bound(n_rejected, n_good, alpha)
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams, found by sorting and comparing neighbours."""

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def build_ngram_struct(digest: Column, start: Column) -> Column:
        text = F.concat_ws(" ", *get_ngram(start))
        return F.struct(
            digest.alias("digest"), text.alias("text"), start.alias("start")
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram.text.isin(
                F.get(sorted_ngrams, i - 1).text, F.get(sorted_ngrams, i + 1).text
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(starts, lambda start, i: F.get(starts, i + 1) - start)
        return F.aggregate(
            gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, F.lit(REPEAT_WINDOW))
        )

    def count_from_digests(digests: Column) -> Column:
        starts = let(
            F.sort_array(F.transform(digests, build_ngram_struct)),
            find_duplicate_starts,
        )
        all_distinct = F.size(F.array_distinct(digests)) == F.size(digests)
        return F.when(all_distinct, 0).otherwise(let(starts, count_covered_words))

    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    digests = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    return F.when(
        F.size(words) > REPEAT_WINDOW, let(digests, count_from_digests)
    ).otherwise(0)
