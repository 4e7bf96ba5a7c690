"""Tests for term counts and the source audit against pure Python. All texts are synthetic."""

import random
import re
from collections import Counter, defaultdict

import pytest

from shelfwise.llm import source_divergence, term_counting
from shelfwise.llm.source_divergence import audit_sources
from shelfwise.llm.term_counting import partial_term_counts
from shelfwise.plans.lineage import small_table
from tests.llm.corpora import EDGE_CASE_ROWS, documents, ascii_lower, random_text
from tests.support import rows_of

METADATA_SCHEMA = ", lang string, source string"


def extract_terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_audit(
    rows: list[tuple], min_documents: int, weight: int = 1
) -> list[tuple]:
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    result = []
    for _, text, lang, source in rows:
        counts[lang or ""][source or ""].update(extract_terms(text))
        doc_freqs[lang or ""].update(set(extract_terms(text)))

    def compute_distribution(
        term_counts: Counter, vocabulary: list[str]
    ) -> dict[str, int]:
        total = sum(weight * term_counts[term] + 2 for term in vocabulary)
        return {
            term: 1 + 10**9 * (weight * term_counts[term] + 2) // total
            for term in vocabulary
        }

    def divergence(p: int, q: int) -> int:
        return (p - q) ** 2 // (p + q)

    for lang, sources in counts.items():
        vocabulary = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]
        lang_dist = compute_distribution(sum(sources.values(), Counter()), vocabulary)
        source_dists = {
            source: compute_distribution(term_counts, vocabulary)
            for source, term_counts in sources.items()
        }
        for source, p in source_dists.items():
            pairs = {
                o: sum(divergence(p[t], q[t]) for t in vocabulary)
                for o, q in source_dists.items()
                if o != source
            }
            overrepresented = [
                term
                for term in vocabulary
                if sources[source][term] and p[term] > lang_dist[term]
            ]
            terms = {
                term: divergence(p[term], lang_dist[term]) for term in overrepresented
            }
            for part, values, limit in (("pair", pairs, None), ("term", terms, 10)):
                ranked = sorted(
                    values.items(), key=lambda item: (-item[1], item[0].encode())
                )
                result += [
                    (lang, source, part, *row, n)
                    for n, row in enumerate(ranked[:limit], 1)
                ]
    return sorted(result)


def mixed_corpus() -> list[tuple]:
    rng = random.Random(0)
    languages = ["en", "de", None]
    sources = ["hot"] * 4 + ["a", "b", "c", "é", "😀", "ｚ", "", None]
    rows = [
        (n, random_text(n, 60), rng.choice(languages), rng.choice(sources))
        for n in range(150)
    ]
    rows += [(*row, "en", "odd") for row in EDGE_CASE_ROWS] + [
        (200, random_text(200, 50_000), "de", "long")
    ]
    rows += [
        (201, "same 😀 ｚ", "twins", source) for source in ("x", "y") for _ in range(3)
    ]
    rows += [(202, "other", "twins", "z")] * 3 + [(203, "123", "twins", "mute")]
    return rows + [
        (204, "rare", "none", "p"),
        (205, None, "none", "q"),
        (206, "a", "lone", "r"),
    ]


def test_terms_of_every_length_are_counted_exactly(spark, monkeypatch):
    monkeypatch.setattr(term_counting, "CHUNK_BYTES", 3000)
    rng = random.Random(1)
    lengths = [*range(1, 19), 31, 32, 33, 64, 65, 300]
    vocabulary = [
        "a" * (length - 1) + suffix for length in lengths for suffix in "aBbé"
    ]
    vocabulary += [term[::-1] for term in vocabulary]
    texts = [
        "".join(t + rng.choice(" 0_\0") for t in rng.choices(vocabulary, k=40))
        for _ in range(60)
    ]
    texts += [text for _, text in EDGE_CASE_ROWS] + ["文" * 100_000]
    rows = [
        (n, text, "en", rng.choice(["p", "q", None])) for n, text in enumerate(texts)
    ]

    term_freqs, doc_freqs = Counter(), Counter()
    for _, text, _, source in rows:
        term_freqs.update((source, term) for term in extract_terms(text))
        doc_freqs.update({(source, term) for term in extract_terms(text)})
    counts = partial_term_counts(documents(spark, rows, METADATA_SCHEMA), ["source"])
    actual = rows_of(counts.groupBy("source", "term").sum())
    assert {row[:2]: row[2:] for row in actual} == {
        key: (term_freqs[key], doc_freqs[key]) for key in term_freqs
    }


@pytest.mark.parametrize(("panel", "block"), [(64, 8192), (3, 20)])
def test_audit_matches_reference_for_any_tile_size(spark, monkeypatch, panel, block):
    monkeypatch.setattr(source_divergence, "SOURCES_PER_PANEL", panel)
    monkeypatch.setattr(source_divergence, "TERMS_PER_BLOCK", block)
    rows = mixed_corpus()
    actual = rows_of(
        audit_sources(documents(spark, rows, METADATA_SCHEMA), min_documents=3)
    )
    assert actual == reference_audit(rows, 3)
    assert ("none", "p", "pair", "q", 0, 1) in actual and (
        "twins",
        "x",
        "pair",
        "y",
        0,
        3,
    ) in actual


def test_large_counts_do_not_overflow(spark, monkeypatch):
    def compute_scaled_counts(docs, group_columns):
        counts = partial_term_counts(docs, group_columns)
        return counts.withColumn("occurrences", counts.occurrences * 10**13)

    monkeypatch.setattr(source_divergence, "partial_term_counts", compute_scaled_counts)
    rows = [(1, "a a a b", "en", "x"), (2, "b c", "en", "y")]
    docs = small_table(spark, rows, f"doc_id long, text string{METADATA_SCHEMA}")
    assert rows_of(audit_sources(docs, min_documents=1)) == reference_audit(
        rows, 1, 10**13
    )


def test_empty_corpus_returns_empty_audit(spark):
    audit = audit_sources(documents(spark, [], METADATA_SCHEMA))
    assert rows_of(audit) == []
    assert audit.columns == ["lang", "source", "part", "item", "value", "rank"]
