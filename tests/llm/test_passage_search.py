"""Tests for passage search over shingle segments against an all-pairs comparison."""

import random

import numpy as np
import pytest

from shelfwise.functions.arrays import mix64
from shelfwise.llm import passage_search
from shelfwise.llm.compact_windows import PassageMatchConfig
from shelfwise.plans.lineage import small_table


@pytest.mark.parametrize("alphabet", [14, 400])
def test_multi_pass_search_matches_brute_force(spark, monkeypatch, alphabet):
    rng = random.Random(alphabet)
    config = PassageMatchConfig(min_words=13, shingle_words=2)
    base_text, texts = rng.choices(range(alphabet), k=50), []
    for _ in range(40):
        text = base_text[rng.randrange(15) :]
        for _ in range(rng.randint(1, 8)):
            start = rng.randrange(len(text))
            text[start : start + rng.randint(0, 2)] = rng.choices(
                range(alphabet), k=rng.randint(0, 2)
            )
        texts.append(text)
    texts += texts[:3]

    seen_shingle_sets, expected = set(), set()
    for doc_id, text in enumerate(texts):
        shingle_sets = [
            frozenset(text[start : start + 12]) for start in range(len(text) - 11)
        ]
        trimmed_positions = set()
        for start, shingle_set in enumerate(shingle_sets):
            for candidate in seen_shingle_sets:
                if len(shingle_set & candidate) / len(shingle_set | candidate) >= 0.8:
                    shared = [
                        position
                        for position in range(start, start + 12)
                        if text[position] in candidate
                    ]
                    trimmed_positions.update(range(shared[0], shared[-1] + 2))
        runs = (set(range(start, start + 13)) for start in trimmed_positions)
        expected.update(
            (doc_id, word_index)
            for run in runs
            if run <= trimmed_positions
            for word_index in run
        )
        seen_shingle_sets.update(shingle_sets)

    monkeypatch.setattr(passage_search, "PORTION", 6)
    monkeypatch.setattr(passage_search, "STRETCHES_PER_BLOCK", 4)
    packed = (mix64(np.array(text, np.uint64)).tobytes() for text in texts)
    rows = [(doc_id, 0, 0, shingles) for doc_id, shingles in enumerate(packed)]
    segments = small_table(
        spark, rows, "id long, digest long, first long, shingles binary"
    )
    segments = passage_search.deduplicate_segments(segments, config)
    matches = small_table(
        spark, [], "id long, digest long, source long, start long, end long"
    )
    result = passage_search.find_all_matching_spans(segments, matches, config).collect()
    actual = {
        (row.id, word_index)
        for row in result
        for span in row.spans
        for word_index in range(*span[:2])
    }
    assert actual == expected
