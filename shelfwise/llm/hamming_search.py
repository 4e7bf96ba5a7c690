"""Hamming distance search over 64-bit values, using the general pigeonhole principle.

Split the bits into parts and assign part `i` a threshold `t[i] >= -1`. If the sum of `t[i] + 1`
exceeds the distance, any two values within that distance differ by at most `t[i]` bits in some part
(Qin et al., 2018). Thresholds are allocated per value, so each value can use a larger search radius
in sparse parts and skip dense ones. Candidate estimates affect only the cost, never the result.
"""

from collections.abc import Callable, Iterator
from itertools import combinations
from math import comb, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.arrays import flat
from shelfwise.llm.storage import step
from shelfwise.plans.joins import skew_safe_join, hash_salt, num_salts
from shelfwise.plans.lineage import release

BITS = 64
# Each part is split into slices this wide with exact histograms. Slices are assumed independent.
SLICE_BITS = 11
# Each probe shuffles one row, which costs about as much as verifying this many candidates.
PROBE_COST = 50
PROBES_PER_BATCH = 1 << 18


def find_spanning_edges(
    df: DataFrame, distance: int, num_parts: int | None = None
) -> DataFrame:
    """Return edges `(a, b)` with the same connected components as all pairs within `distance`.

    The nodes are the distinct `bits` values. By default, `num_parts` is chosen to give about one
    value per bucket in each part.
    """
    if not 0 <= distance < BITS or num_parts is not None and not 2 <= num_parts <= BITS:
        raise ValueError(
            f"distance must be from 0 to {BITS - 1}, and parts from 2 to {BITS}"
        )
    count = df.count()
    num_parts = num_parts or max(
        round(BITS / max(log2(count + 1), 20)), distance // 2 + 1, 2
    )
    cooccurrences = _sum_counts(df, _count_bit_cooccurrences, BITS * BITS).reshape(
        BITS, BITS
    )
    layout = BitLayout(group_correlated_bits(cooccurrences / max(count, 1), num_parts))
    estimator = CandidateEstimator(
        layout, _sum_counts(df, layout.histogram, layout.cells)
    )

    def generate_probes(bits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        thresholds = allocate_thresholds(estimator.costs(bits, distance))
        for part, buckets in enumerate(layout.buckets(bits)):
            for threshold in np.unique(thresholds[part]):
                masks = _bit_flip_masks(layout.widths[part], threshold)
                query_rows = np.flatnonzero(thresholds[part] == threshold)
                num_batches = len(query_rows) * len(masks) // PROBES_PER_BATCH + 1
                for rows in np.array_split(query_rows, num_batches):
                    yield (buckets[rows, None] ^ masks).ravel(), bits[rows].repeat(
                        len(masks)
                    )

    bucketed = step(
        _assign_buckets(
            df, lambda bits: ((keys, bits) for keys in layout.buckets(bits))
        )
    )
    salt_counts = bucketed.groupBy("bucket").agg(num_salts(F.count("*")).alias("salts"))
    blocks = (
        bucketed.join(step(salt_counts.filter("salts > 1")), "bucket", "left")
        .groupBy("bucket", hash_salt(F.coalesce("salts", F.lit(1)), "bits"))
        .agg(F.min("bits").alias("lowest"), F.collect_list("bits").alias("members"))
    )
    # Spark's size estimates miss the probe fan-out, so hint a sort-merge join to avoid a broadcast.
    candidates = skew_safe_join(
        _assign_buckets(df, generate_probes).hint("merge"), blocks, "bucket"
    ).filter("lowest < bits")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a = batch["bits"].to_numpy().repeat(pc.list_value_length(batch["members"]))
            b = flat(batch["members"])
            is_match = (b < a) & (np.bitwise_count((a ^ b).view(np.uint64)) <= distance)
            yield pa.record_batch(
                list(_to_star_edges(a[is_match], b[is_match])), ["a", "b"]
            )

    edges = step(
        candidates.select("bits", "members").mapInArrow(verify, "a long, b long")
    )
    release(bucketed)
    return edges


def group_correlated_bits(joint_probs: np.ndarray, num_parts: int) -> list[list[int]]:
    """Split the bits into near-equal parts, greedily adding the most correlated bit to each.

    `joint_probs[i, j]` is the fraction of values with both bits set. Grouping correlated bits makes
    a part highly selective for most values and unselective for a few, which thresholds can exploit.
    """
    bit_probs = joint_probs.diagonal()
    stddev = np.sqrt(bit_probs * (1 - bit_probs)) + 1e-9
    correlation = np.abs(joint_probs - np.outer(bit_probs, bit_probs)) / np.outer(
        stddev, stddev
    )
    np.fill_diagonal(correlation, 0)
    unassigned, groups = list(range(BITS)), []
    for width in map(len, np.array_split(range(BITS), num_parts)):
        group = [
            unassigned.pop(
                correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < width:
            group.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, group)].sum(axis=1).argmax()
                )
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost `thresholds[part, value]`, using dynamic programming over the parts.

    `costs[part, t + 1, value]` is the cost of threshold `t`, from -1 to the target distance.
    """
    num_parts, num_options, num_values = costs.shape
    min_costs, choices = costs[0], []
    for part_costs in costs[1:]:
        totals = [
            part_costs[: budget + 1] + min_costs[budget::-1]
            for budget in range(num_options)
        ]
        choices.append(np.stack([total.argmin(axis=0) for total in totals]))
        min_costs = np.stack([total.min(axis=0) for total in totals])
    allocation = np.empty((num_parts, num_values), np.int64)
    allocation[0] = num_options - 1
    for part in range(num_parts - 1, 0, -1):
        allocation[part] = choices[part - 1][allocation[0], np.arange(num_values)]
        allocation[0] -= allocation[part]
    return allocation - 1


class BitLayout:
    """Assignment of bit positions to parts, and to the histogram slices within each part."""

    def __init__(self, groups: list[list[int]]):
        self.groups = groups
        self.widths = list(map(len, groups))
        self.slices = [
            (part, group[start : start + SLICE_BITS])
            for part, group in enumerate(groups)
            for start in range(0, len(group), SLICE_BITS)
        ]
        self.cells = len(self.slices) << SLICE_BITS

    def buckets(self, bits: np.ndarray) -> list[np.ndarray]:
        """Return bucket keys per part: the part's bits, with the part index in the high bits."""
        return [
            _gather_bits(bits, group) | part << 32
            for part, group in enumerate(self.groups)
        ]

    def slice_keys(self, bits: np.ndarray) -> list[np.ndarray]:
        """Extract each slice's bits from the values as histogram keys."""
        return [_gather_bits(bits, positions) for _, positions in self.slices]

    def histogram(self, bits: np.ndarray) -> np.ndarray:
        """Return the number of values per key, concatenated across slices."""
        counts = [
            np.bincount(keys, minlength=1 << SLICE_BITS)
            for keys in self.slice_keys(bits)
        ]
        return np.concatenate(counts)


class CandidateEstimator:
    """Estimates how many indexed values are near a query value within one part."""

    def __init__(self, layout: BitLayout, histogram: np.ndarray):
        counts = histogram.reshape(len(layout.slices), -1)
        self._layout = layout
        self._total = counts[0].sum()
        # _shares[slice, d, key] is the fraction of values at Hamming distance d from the key.
        self._shares = np.zeros((len(counts), SLICE_BITS + 1, counts.shape[1]))
        self._shares[:, 0] = counts / max(self._total, 1)
        for bit in range(SLICE_BITS):
            self._shares[:, 1:] += self._shares[
                :, :-1, np.arange(counts.shape[1]) ^ 1 << bit
            ]

    def costs(self, bits: np.ndarray, distance: int) -> np.ndarray:
        """Return the costs for `allocate_thresholds`: estimated candidate count plus probe cost."""
        widths = self._layout.widths
        num_distances = distance + 1
        estimates = np.zeros((len(widths), num_distances, len(bits)))
        estimates[:, 0] = self._total
        keys = self._layout.slice_keys(bits)
        for (part, _), fractions, key in zip(self._layout.slices, self._shares, keys):
            previous, estimates[part] = estimates[part].copy(), 0
            for slice_distance, fraction in enumerate(fractions[:num_distances, key]):
                estimates[part, slice_distance:] += (
                    previous[: num_distances - slice_distance] * fraction
                )
        probes = np.array(
            [[comb(width, d) for d in range(num_distances)] for width in widths], float
        )
        return np.insert(
            (estimates + PROBE_COST * probes[:, :, None]).cumsum(axis=1), 0, 0, axis=1
        )


def _gather_bits(bits: np.ndarray, positions: list[int]) -> np.ndarray:
    return sum((bits >> position & 1) << i for i, position in enumerate(positions))


def _bit_flip_masks(width: int, threshold: int) -> np.ndarray:
    """Return all `width`-bit masks with at most `threshold` bits set."""
    bit_masks = [1 << position for position in range(width)]
    subsets = (
        subset
        for count in range(threshold + 1)
        for subset in combinations(bit_masks, count)
    )
    return np.fromiter(map(sum, subsets), np.int64)


def _count_bit_cooccurrences(bits: np.ndarray) -> np.ndarray:
    bit_matrix = (bits[:, None] >> np.arange(BITS) & 1).astype(float)
    return (bit_matrix.T @ bit_matrix).astype(np.int64).ravel()


def _sum_counts(
    df: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], num_bins: int
) -> np.ndarray:
    """Apply `count_fn` to each batch of `bits` and sum the resulting `num_bins`-length arrays."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (count_fn(batch["bits"].to_numpy()) for batch in batches),
            np.zeros(num_bins, int),
        )
        yield pa.record_batch(
            {"cell": np.flatnonzero(total), "total": total[total != 0]}
        )

    sums = (
        df.mapInArrow(sum_partition, "cell long, total long")
        .groupBy("cell")
        .sum("total")
    )
    return np.bincount(
        *(column.to_numpy() for column in sums.toArrow().columns), num_bins
    )


def _assign_buckets(
    df: DataFrame, bucket_fn: Callable[[np.ndarray], Iterator[tuple]]
) -> DataFrame:
    """Return `(bucket, bits)` rows from the array pairs that `bucket_fn` yields for each batch."""

    def bucket_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in bucket_fn(batch["bits"].to_numpy()):
                yield pa.record_batch(list(columns), ["bucket", "bits"])

    return df.mapInArrow(bucket_partition, "bucket long, bits long")


def _to_star_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each connected component to edges from its other nodes to its minimum node."""
    nodes, endpoints = np.unique_inverse(np.stack([a, b]))
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    is_child = root != np.arange(len(nodes))
    return nodes[is_child], nodes[root[is_child]]
