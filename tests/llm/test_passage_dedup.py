"""Tests for compact windows and passage deduplication against brute-force search."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfwise.llm import window_collisions
from shelfwise.llm.compact_windows import cartesian_windows, compact_windows
from shelfwise.llm.passage_dedup import PassageMatchConfig, remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_extra_columns,
    documents,
    ascii_lower,
    random_text,
    split_words,
)
from tests.support import rows_of

PASSAGE = random_text(1, 80)
LONG_TEXT = random_text(2, 30_000, per_line=40)


def edit_words(text: str, *changes: tuple[int, str]) -> str:
    words = text.split(" ")
    for position, replacement in changes:
        words[position] = replacement
    return " ".join(words)


def wrap_in_random_text(seed: int, passage: str) -> str:
    return f"{random_text(seed, 29)} before{seed}\n{passage}\nafter{seed} {random_text(seed + 1, 19)}"


def removed_positions(row) -> set[int]:
    return {
        position for span in row.passages for position in range(span.start, span.end)
    }


@given(
    st.lists(st.lists(st.integers(0, 6), max_size=25), min_size=1), st.integers(1, 7)
)
def test_windows_partition_all_long_subsequences_by_their_leftmost_minimum(
    texts, width
):
    values = np.array([value for text in texts for value in text], np.uint64) << 32
    offsets = np.cumsum([0, *map(len, texts)])
    windows = cartesian_windows(values, offsets[:-1], offsets[1:] - 1, width).T.tolist()
    covered = sorted(
        (i, j, centre)
        for left, centre, right in windows
        for i in range(left, centre + 1)
        for j in range(max(centre, i + width - 1), right + 1)
    )
    assert covered == [
        (i, j, i + values[i : j + 1].argmin())
        for start, end in zip(offsets, offsets[1:])
        for i in range(start, end)
        for j in range(i + width - 1, end)
    ]
    assert all(right - left + 1 >= width for left, _, right in windows)


def test_signatures_are_sparse_and_uniformly_distributed():
    signatures = compact_windows(pa.array([LONG_TEXT]), PassageMatchConfig())[
        "signature"
    ]
    bucket_counts = np.bincount((signatures >> 62).astype(int))
    assert bucket_counts == pytest.approx([30_000 * 8 * 2 / 47 / 4] * 4, rel=0.1)


@pytest.fixture(scope="module")
def cases(spark):
    rows = [
        (1, wrap_in_random_text(10, PASSAGE)),
        (2, wrap_in_random_text(20, PASSAGE)),
        (3, wrap_in_random_text(30, edit_words(PASSAGE, (40, "changed")))),
        (
            4,
            wrap_in_random_text(
                40, edit_words(PASSAGE, (40, f"{PASSAGE.split()[40]} inserted"))
            ),
        ),
        (
            5,
            wrap_in_random_text(
                50, PASSAGE.encode().upper().decode().replace(" ", "\t ")
            ),
        ),
        (6, wrap_in_random_text(60, " ".join(PASSAGE.split()[:49]))),
        (
            7,
            wrap_in_random_text(
                70,
                edit_words(
                    PASSAGE, *((position, "x") for position in range(5, 80, 12))
                ),
            ),
        ),
        (8, f"{random_text(80, 70)} {random_text(80, 70)}"),
        (10, LONG_TEXT),
        (11, LONG_TEXT),
        (12, "echo " * 3000),
        (13, "echo " * 2000),
        (14, PASSAGE),
        (14, PASSAGE),
        (None, PASSAGE),
        *(
            (100 + copy, wrap_in_random_text(1000 + 2 * copy, PASSAGE))
            for copy in range(200)
        ),
        *EDGE_CASE_ROWS,
    ]
    result = remove_repeated_passages(documents(spark, rows))
    assert_preserves_extra_columns(result, "passages")
    actual = result.collect()
    assert len(actual) == len(rows)
    return dict(rows), actual, {row.doc_id: row for row in actual}


def test_removes_only_the_duplicate_passage_from_later_documents(cases):
    texts, _, by_id = cases
    for doc_id in (2, *range(100, 300)):
        assert [tuple(span) for span in by_id[doc_id].passages] == [(30, 110, 1)]
        assert by_id[doc_id].text == texts[doc_id].replace(PASSAGE, "")


def test_removes_near_duplicate_passages(cases):
    assert [cases[2][doc_id].n_removed_words for doc_id in (3, 4, 5)] == [80, 81, 80]


def test_keeps_first_occurrences_and_short_dissimilar_or_intra_document_repeats(cases):
    texts, _, by_id = cases
    for doc_id in (1, 6, 7, 8, 10, 12):
        assert (by_id[doc_id].text, by_id[doc_id].passages) == (texts[doc_id], [])


def test_long_and_periodic_texts_are_fully_deduplicated(cases):
    assert [cases[2][doc_id].n_removed_words for doc_id in (11, 13)] == [30_000, 2000]


def test_handles_edge_case_rows(cases):
    actual = [(row.doc_id, row.text) for row in cases[1]]
    assert actual.count((14, "")) == 2 and (None, "") in actual
    assert all(actual.count(row) == EDGE_CASE_ROWS.count(row) for row in EDGE_CASE_ROWS)


def test_shared_fragment_dedup_agrees_with_brute_force(spark):
    """Build texts from shared fragments so most signatures first occur in unrelated passages."""
    rng = random.Random(7)
    config = PassageMatchConfig(min_words=20, shingle_words=2)
    fragments = [random_text(seed, rng.randint(6, 14)) for seed in range(7)]
    texts = [" ".join(rng.choices(fragments, k=6)) for _ in range(60)]
    actual = remove_repeated_passages(
        documents(spark, list(enumerate(texts))), config
    ).collect()

    seen_passages = set()
    seen_shingle_sets = set()
    n_removed = 0
    n_removable = 0
    for row in sorted(actual, key=lambda row: row.doc_id):
        words = split_words(ascii_lower(texts[row.doc_id]))
        passages = [
            tuple(words[start : start + 20]) for start in range(len(words) - 19)
        ]
        shingle_sets = [frozenset(pairwise(passage)) for passage in passages]
        exact_positions, near_positions, trimmed_positions = set(), set(), set()
        for start, (passage, shingles) in enumerate(zip(passages, shingle_sets)):
            if passage in seen_passages:
                exact_positions.update(range(start, start + 20))
            for candidate in seen_shingle_sets:
                if len(shingles & candidate) / len(shingles | candidate) >= 0.8:
                    shared = [
                        i
                        for i, pair in enumerate(pairwise(passage), start)
                        if pair in candidate
                    ]
                    near_positions.update(range(start, start + 20))
                    trimmed_positions.update(range(shared[0], shared[-1] + 2))
        runs = (set(range(start, start + 20)) for start in trimmed_positions)
        removable = set().union(*(run for run in runs if run <= trimmed_positions))
        assert exact_positions <= removed_positions(row) <= near_positions
        n_removed = n_removed + len(removed_positions(row) & removable)
        n_removable = n_removable + len(removable)
        seen_passages.update(passages)
        seen_shingle_sets.update(shingle_sets)
    assert n_removed >= 0.9 * n_removable > 0


def test_earlier_excerpts_do_not_mask_near_duplicates(spark):
    """A passage's signatures first occur in documents that contain only short excerpts of it."""
    rows = []
    for case in range(30):
        passage = random_text(5000 + case, 60)
        excerpts = [
            " ".join(passage.split()[start : start + 20]) for start in range(0, 41, 10)
        ]
        excerpts = [
            wrap_in_random_text(6000 + 10 * case + 2 * n, excerpt)
            for n, excerpt in enumerate(excerpts)
        ]
        texts = [*excerpts, passage, edit_words(passage, (15 + case, "changed"))]
        rows += enumerate(texts, 10 * case)
    actual = rows_of(
        remove_repeated_passages(documents(spark, rows)), "doc_id", "n_removed_words"
    )
    assert actual == [(doc_id, 60 if doc_id % 10 == 6 else 0) for doc_id, _ in rows]


def test_partial_match_does_not_mask_full_match(spark):
    texts = [
        wrap_in_random_text(10, random_text(3, 49)),
        wrap_in_random_text(20, random_text(3, 50)),
        wrap_in_random_text(30, random_text(3, 50)),
    ]
    result = remove_repeated_passages(documents(spark, list(enumerate(texts))))
    assert rows_of(result, "doc_id", "n_removed_words") == [(0, 0), (1, 0), (2, 50)]


def test_result_is_independent_of_block_and_bucket_size(spark, monkeypatch):
    rng = random.Random(8)
    fragments = [random_text(seed, 20 + seed) for seed in range(12)]
    docs = documents(
        spark, [(n // 2, " ".join(rng.choices(fragments, k=15))) for n in range(80)]
    )
    expected = rows_of(remove_repeated_passages(docs.coalesce(1)), "doc_id", "text")
    monkeypatch.setattr(window_collisions, "BLOCK_BYTES", 9000)
    monkeypatch.setattr(window_collisions, "WINDOWS_PER_BUCKET", 2000)
    assert rows_of(remove_repeated_passages(docs), "doc_id", "text") == expected
    assert expected != rows_of(docs, "doc_id", "text")


def test_handles_empty_input(spark):
    assert (
        remove_repeated_passages(documents(spark, [])).select("passages").collect()
        == []
    )


def test_rejects_invalid_config():
    for settings in ({"min_words": 4}, {"similarity": 0}, {"min_collisions": 9}):
        with pytest.raises(ValueError):
            PassageMatchConfig(**settings)
