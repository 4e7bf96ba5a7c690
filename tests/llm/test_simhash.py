"""Tests for SimHash fingerprints, threshold allocation and grouping against brute force."""

from itertools import product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from shelfwise.llm.hamming_search import (
    BitLayout,
    CandidateEstimator,
    allocate_thresholds,
    group_correlated_bits,
    find_spanning_edges,
)
from shelfwise.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from shelfwise.plans.lineage import small_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_extra_columns,
    documents,
    ascii_lower,
    random_text,
    split_words,
)


def reference_simhash(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + 3]).encode(), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def min_reachable_nodes(n_nodes: int, edges) -> np.ndarray:
    labels, (src, dst) = np.arange(n_nodes), np.reshape(edges, (-1, 2)).T.astype(int)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, np.append(src, dst), labels[np.append(dst, src)])
    return labels


def brute_force_components(values: np.ndarray, distance: int) -> np.ndarray:
    adjacency = np.bitwise_count(values[:, None] ^ values) <= distance
    return min_reachable_nodes(len(values), np.argwhere(adjacency))


def flip_random_bits(
    rng: np.random.Generator, value: int, n_flips: int, among: int = 64
) -> int:
    return value ^ sum(
        1 << int(bit) for bit in rng.choice(among, n_flips, replace=False)
    )


def test_dynamic_programming_finds_minimum_cost_allocation():
    costs = np.random.default_rng(0).exponential(size=(4, 6, 50)).cumsum(axis=1)
    actual = allocate_thresholds(costs) + 1
    allocations = [
        allocation for allocation in product(range(6), repeat=4) if sum(allocation) == 5
    ]
    for value in range(50):
        expected = min(
            allocations, key=lambda allocation: costs[range(4), allocation, value].sum()
        )
        assert tuple(actual[:, value]) == expected


def test_correlated_bits_are_grouped_together():
    bit_matrix = np.random.default_rng(0).integers(0, 2, (2000, 64))
    bit_matrix[:, [9, 30, 63]] = bit_matrix[:, [1]]
    bit_matrix[:, 44] = 1 - bit_matrix[:, 1]
    groups = group_correlated_bits(bit_matrix.T @ bit_matrix / 2000, 3)
    assert sorted(bit for group in groups for bit in group) == list(range(64))
    assert any({1, 9, 30, 44, 63} <= set(group) for group in groups)


def test_allocation_skips_skewed_bit_partition():
    values = np.random.default_rng(0).integers(0, 2**63, 20_000)
    values[:10_000] &= ~0xFFFF
    layout = BitLayout(np.arange(64).reshape(4, 16).tolist())
    costs = CandidateEstimator(layout, layout.histogram(values)).costs(values, 3)
    thresholds = allocate_thresholds(costs)
    assert (thresholds.sum(axis=0) == 0).all() and (thresholds[0, :10_000] == -1).all()
    assert (thresholds[:, 10_000:] == 0).mean() > 0.99


@pytest.mark.parametrize(
    ("distance", "parts"), [(3, None), (3, 2), (3, 4), (6, None), (0, None)]
)
def test_spanning_edges_match_brute_force_components(spark, distance, parts):
    rng, values = np.random.default_rng(distance), set()
    for value in rng.integers(0, 2**64, 150, np.uint64).tolist():
        for _ in range(8):
            values.add(
                value := flip_random_bits(rng, value, rng.integers(1, distance + 3))
            )
    values.update(flip_random_bits(rng, 2**63, 6, among=20) for _ in range(1500))
    values = np.array(sorted(values), np.uint64)
    index_by_value = {
        value: i for i, value in enumerate(values.view(np.int64).tolist())
    }

    df = small_table(
        spark, [(value,) for value in index_by_value], "bits long"
    ).repartition(3)
    edges = [
        (index_by_value[a], index_by_value[b])
        for a, b in find_spanning_edges(df, distance, parts).collect()
    ]
    expected = brute_force_components(values, distance)
    assert np.array_equal(min_reachable_nodes(len(values), edges), expected)


def test_groups_and_drops_near_duplicates_including_edge_cases(spark):
    rows = [
        (n, f"{random_text(n % 10, 400)} {random_text(n, n % 7)}") for n in range(120)
    ]
    rows += [(200 + n, "A Crowd of COPIES") for n in range(100)]
    rows += [
        (400, "a\tcrowd  of\ncopies"),
        (401, random_text(401, 30_000)),
        (None, rows[3][1]),
    ]
    rows = sorted(rows + EDGE_CASE_ROWS, key=lambda row: (row[0] is None, row[0] or 0))
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = brute_force_components(np.array(fingerprints, np.uint64), 3)

    result = find_near_duplicate_groups(documents(spark, rows))
    assert_preserves_extra_columns(result, "fingerprint")
    actual = [
        (r.doc_id, r.text, r.fingerprint % 2**64, r.component_id)
        for r in result.collect()
    ]
    expected = [
        (*row, bits, rows[root][0])
        for row, bits, root in zip(rows, fingerprints, components)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert len(set(components)) < len(set(fingerprints))

    deduplicated = (
        drop_near_duplicates(documents(spark, rows)).select("doc_id", "text").collect()
    )
    assert sorted(map(tuple, deduplicated), key=repr) == sorted(
        (rows[n] for n in set(components)), key=repr
    )


def test_handles_empty_input(spark):
    assert (
        find_near_duplicate_groups(documents(spark, []))
        .select("component_id")
        .isEmpty()
    )
