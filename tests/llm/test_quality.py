"""Tests for quality metrics against a pure Python reference, and for calibration risk bounds."""

import re
from collections import Counter
from fractions import Fraction
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm.binomial import binomial_cdf, clopper_pearson_upper_bound
from shelfwise.llm.quality import (
    CUTOFFS,
    calibrate,
    evaluate_quality,
    compute_quality_metrics,
)
from shelfwise.plans.lineage import small_table
from shelfwise.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_extra_columns,
    documents,
    random_text,
    split_words,
)
from tests.support import sample_data_dir, rows_of

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABELS_SCHEMA = "doc_id long, quality int"
SCORES_SCHEMA = "id long, stratum int, score double, base_failed boolean"


def reference_base_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 50 or 2 * n_repeat_words > len(words),
    )


def exact_binomial_cdf(events: int, trials: int, rate: float) -> float:
    p = Fraction(rate).limit_denominator(10**9)
    return float(
        sum(comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in range(events + 1))
    )


def test_binomial_cdf_and_upper_bound_match_exact_values(spark):
    cases = [(0, 1), (0, 59), (1, 21), (3, 100), (20, 700), (0, 700)]
    df = small_table(spark, cases, "events long, trials long")
    events, trials = F.col("events"), F.col("trials")
    cdf = binomial_cdf(events, trials, F.lit(0.05))
    upper_bound = clopper_pearson_upper_bound(events, trials, 0.01)
    for events, trials, cdf, upper_bound in df.select("*", cdf, upper_bound).collect():
        assert cdf == pytest.approx(exact_binomial_cdf(events, trials, 0.05), rel=1e-9)
        assert exact_binomial_cdf(events, trials, upper_bound) == pytest.approx(
            0.01, rel=1e-6
        )


def test_metrics_and_filter_decisions_including_edge_cases(spark):
    low_quality_texts = [random_text(n, 80).replace(" ", "### ") for n in range(6)]
    rows = [
        *((n, random_text(n, 80, 10), [None, "en"][n % 2]) for n in range(300)),
        *(
            (300 + n, text, [None, "en", "rare"][n % 3])
            for n, text in enumerate(low_quality_texts)
        ),
        (400, random_text(400, 80), "rare"),
        (401, "a a a a", "en"),
        (402, "a b c d\n \na b c d\n \nx a b c\r\nx a b c", "en"),
        (403, f"{random_text(1, 25)} {random_text(2, 50)} {random_text(1, 25)}", "en"),
        (404, f"{random_text(1, 26)} {random_text(2, 50)} {random_text(1, 26)}", "en"),
        (405, random_text(405, 60_000, 30), "en"),
        *((*row, "en") for row in EDGE_CASE_ROWS),
    ]
    labels = [(n, int(not 300 <= n < 400)) for n in range(401)]
    labels += [(0, 0), (1, 1), (2, None), (None, 1)]
    docs = documents(spark, rows, ", lang string")
    result = evaluate_quality(docs, small_table(spark, labels, LABELS_SCHEMA))
    assert_preserves_extra_columns(result, "n_words", "score", "kept")
    actual = result.collect()

    assert len(actual) == len(rows)
    assert all(
        tuple(row[name] for name in BASE_COLUMNS) == reference_base_metrics(row.text)
        for row in actual
    )
    assert all(row.cutoff is None for row in actual if row.lang == "rare")
    assert {row.doc_id for row in actual if row.kept} == {
        *range(300),
        302,
        305,
        400,
        403,
        405,
    }


def test_risk_bound_holds_for_all_strata_simultaneously(spark):
    """Good scores are exponential, so true risk is known. Bad scores push the cutoffs lower."""
    rng = np.random.default_rng(1)
    n_strata = 60
    n_good = 250
    n_bad = 250
    scale = np.linspace(0.3, 1.5, n_strata)
    scores = [
        (stratum, float(score), is_good)
        for stratum in range(n_strata)
        for is_good, count in ((1, n_good), (0, n_bad))
        for score in scale[stratum] * (rng.exponential(size=count) + 1 - is_good)
    ]
    scores_df = small_table(
        spark, [(n, *row[:2], False) for n, row in enumerate(scores)], SCORES_SCHEMA
    )
    labels = small_table(
        spark, [(n, row[2]) for n, row in enumerate(scores)], LABELS_SCHEMA
    )
    cutoffs = calibrate(scores_df, labels, risk=0.1).collect()

    risks = [np.exp(-row.cutoff / scale[row.stratum]) for row in cutoffs]
    assert len(cutoffs) == n_strata and max(risks) <= 0.1 and np.mean(risks) > 0.01
    for row in cutoffs:
        assert row.p_value == pytest.approx(
            exact_binomial_cdf(row.good_rejected, n_good, 0.1)
        )
        assert row.p_value <= 0.05 / n_strata and row.risk_bound <= 0.1


def test_selects_certified_cutoff_with_fewest_misclassifications(spark):
    rng = np.random.default_rng(2)
    sizes = {None: 150, 1: 90, 2: 200, 3: 120, 4: 20}
    scores, expected = [], {}
    for stratum, size in sizes.items():
        good_scores = rng.exponential(0.4, size)
        bad_scores = rng.uniform(0.5, 6, 0 if stratum == 3 else 60)
        scores += [
            (stratum, float(s), i < size)
            for i, s in enumerate([*good_scores, *bad_scores])
        ]
        certified = [
            ((good_scores > cutoff).sum() + (bad_scores <= cutoff).sum(), -cutoff)
            for cutoff in CUTOFFS
            if exact_binomial_cdf(int((good_scores > cutoff).sum()), size, 0.1)
            <= 0.05 / len(sizes)
        ]
        if certified:
            expected[stratum] = -min(certified)[1]

    scores_df = small_table(
        spark, [(n, *row[:2], False) for n, row in enumerate(scores)], SCORES_SCHEMA
    )
    labels = small_table(
        spark, [(n, int(row[2])) for n, row in enumerate(scores)], LABELS_SCHEMA
    )
    assert (
        dict(rows_of(calibrate(scores_df, labels, risk=0.1), "stratum", "cutoff"))
        == expected
    )
    assert set(expected) == {None, 1, 2, 3} and expected[3] == CUTOFFS[-1]


def test_keeps_document_with_score_equal_to_cutoff(spark, monkeypatch):
    docs = documents(
        spark,
        [(1, random_text(1, 80), "at"), (2, random_text(1, 80), "above")],
        ", lang string",
    )
    score = compute_quality_metrics(docs).first().score
    cutoffs = [("at", score), ("above", float(np.nextafter(score, 0)))]
    cutoffs = small_table(spark, cutoffs, "stratum string, cutoff double")
    monkeypatch.setattr("shelfwise.llm.quality.calibrate", lambda *_: cutoffs)
    assert rows_of(evaluate_quality(docs, None), "doc_id", "kept") == [
        (1, True),
        (2, False),
    ]


def test_more_strata_require_more_labels_per_stratum(spark):
    def count_certified_strata(n_strata: int) -> int:
        rows = [(n, n % n_strata, 0.1, False) for n in range(59 * n_strata)]
        labels = small_table(spark, [(row[0], 1) for row in rows], LABELS_SCHEMA)
        return calibrate(small_table(spark, rows, SCORES_SCHEMA), labels).count()

    assert (count_certified_strata(1), count_certified_strata(2)) == (1, 0)


def test_accuracy_on_holdout_labels(spark):
    docs, labels = (
        read_table(spark, sample_data_dir("sf0.1"), n) for n in ("documents", "labels")
    )
    evaluated_df = evaluate_quality(docs, labels.where("xxhash64(doc_id) < 0")).where(
        "NOT base_failed"
    )
    holdout_df = evaluated_df.join(labels.where("xxhash64(doc_id) >= 0"), "doc_id")
    retention_rates = dict(
        rows_of(holdout_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))))
    )
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.1


def test_handles_empty_inputs_and_uses_no_python_udfs(spark):
    docs = documents(spark, [], ", lang string")
    assert (
        evaluate_quality(docs, small_table(spark, [], LABELS_SCHEMA))
        .select("kept")
        .isEmpty()
    )
    plan = compute_quality_metrics(docs)._jdf.queryExecution().analyzed().toString()
    assert not re.search("Python|Arrow|Pandas", plan)
