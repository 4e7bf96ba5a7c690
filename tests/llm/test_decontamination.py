"""Tests for benchmark n-gram decontamination against a pure Python reference."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from shelfwise.llm import decontamination
from shelfwise.llm.decontamination import decontaminate, find_contamination
from shelfwise.llm.words import NON_ALPHANUMERIC_TABLE, TokenizedTexts
from shelfwise.plans.lineage import small_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_extra_columns,
    documents,
    ascii_lower,
    random_text,
)
from tests.support import rows_of

BENCHMARK_ITEM = random_text(1, 25)
BENCHMARK_ITEMS = [
    (9, BENCHMARK_ITEM),
    (9, BENCHMARK_ITEM),
    (10, f"{' '.join(BENCHMARK_ITEM.split()[:12])} {random_text(2, 5)}"),
    (11, "Short ITEM, this!"),
    (12, "文字\u00a0列"),
    (13, " ?! "),
    (14, None),
    (None, "nameless entry"),
    *((100 + n, " ".join(random.Random(n).choices("ab", k=11))) for n in range(20)),
]
ROWS = [
    (1, f"{random_text(3, 30)} {BENCHMARK_ITEM} {random_text(4, 30)}"),
    (2, "-\n".join(BENCHMARK_ITEM.split()[5:15]).encode().upper().decode()),
    (3, " ".join(BENCHMARK_ITEM.split()[:9])),
    (4, " ".join(BENCHMARK_ITEM.split()[9:18])),
    (5, "Keep: short_item_this, and a nameless entry."),
    (6, f"{random_text(5, 200_000)} {BENCHMARK_ITEM}"),
    *((20 + n, " ".join(random.Random(-n).choices("ab", k=60))) for n in range(20)),
    *EDGE_CASE_ROWS,
]


def reference_contamination(text: str | None) -> tuple:
    def tokenize(text: str | None) -> tuple:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ngram_index = {}
    for item_id, item in BENCHMARK_ITEMS:
        for start in range(max(len(tokenize(item)) - 9, bool(tokenize(item)))):
            ngram_index.setdefault(tokenize(item)[start : start + 10], set()).add(
                item_id
            )
    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for size in set(map(len, ngram_index)):
        for start in range(len(words) - size + 1):
            if matched_ids := ngram_index.get(words[start : start + size]):
                hit_positions.update(range(start, start + size))
                item_ids |= matched_ids
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, item_ids - {None})),
        bool(hit_positions),
    )


def benchmark(spark, items=BENCHMARK_ITEMS):
    return small_table(spark, items, "item_id long, text string")


@pytest.mark.parametrize("limit", [1 << 20, 2000])
def test_contamination_matches_reference_for_any_broadcast_limit(spark, limit):
    result = find_contamination(
        documents(spark, ROWS), benchmark(spark), max_broadcast_bytes=limit
    )
    assert_preserves_extra_columns(result, "n_words")
    actual = result.collect()
    assert len(actual) == len(ROWS)
    for row in actual:
        assert (
            row.n_words,
            row.n_hit,
            row.item_ids,
            row.contaminated,
        ) == reference_contamination(row.text)


def test_removes_contaminated_documents_or_spans(spark):
    docs = documents(spark, [*ROWS[:5], (7, None)])
    assert rows_of(decontaminate(docs, benchmark(spark)), "doc_id") == [
        (3,),
        (4,),
        (7,),
    ]
    assert rows_of(
        decontaminate(docs, benchmark(spark), "spans"), "doc_id", "text"
    ) == [
        (1, f"{random_text(3, 30)}  {random_text(4, 30)}"),
        (2, ""),
        *ROWS[2:4],
        (5, "Keep: , and a ."),
        (7, None),
    ]


def test_hash_collisions_do_not_count_as_matches(monkeypatch):
    monkeypatch.setattr(
        TokenizedTexts, "hashes", lambda words: np.zeros(len(words.starts), np.uint64)
    )
    hash_set = decontamination._build_hash_set(
        pa.table({"words": ["b c", "x y"], "items": [["1"], ["2"]]})
    )
    words = TokenizedTexts(pa.array(["a b, c x", "y z"]), NON_ALPHANUMERIC_TABLE)
    assert [hit[:3] for hit in decontamination._find_occurrences(words, hash_set)] == [
        (0, 1, 3)
    ]


def test_handles_empty_inputs(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).isEmpty()
    assert decontaminate(documents(spark, ROWS), benchmark(spark, [])).count() == len(
        ROWS
    )
