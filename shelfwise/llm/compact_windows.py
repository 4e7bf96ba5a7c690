"""Compact windows: a compressed representation of the min-hashes of a text's long subsequences.

In the Cartesian tree of a text's shingle hashes, a node `centre` whose subtree covers `left` to
`right` is the min-hash of every subsequence within that range that contains it (Peng, Wang and
Deng, 2023). Subtrees narrower than the minimum subsequence length are never built, which leaves
about `2 / width` windows per shingle and hash function.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfwise.functions.arrays import mix64
from shelfwise.llm.vectors import chunk_slices
from shelfwise.llm.words import TokenizedTexts
from shelfwise.plans.ranking import require_positive

LOW_32_MASK = np.uint64(0xFFFFFFFF)
# A window's min-hash, text index and centre, and how far a passage can extend on either side.
WINDOW_DTYPE = np.dtype(
    [
        ("signature", "<u8"),
        ("text", "<i4"),
        ("centre", "<i4"),
        ("before", "<i2"),
        ("after", "<i2"),
    ]
)


@dataclass(frozen=True)
class PassageMatchConfig:
    """Settings for matching passages of `min_words` words at a shingle set `similarity` threshold.

    A passage is a candidate if `min_collisions` of its `hashes` min-hashes occurred earlier. The
    defaults give 99% recall at the threshold, and higher recall above it.
    """

    min_words: int = 50
    similarity: float = 0.8
    shingle_words: int = 5
    hashes: int = 8
    min_collisions: int = 4

    def __post_init__(self):
        require_positive(
            shingle_words=self.shingle_words, min_collisions=self.min_collisions
        )
        if not 0 < self.width < 2**15:
            raise ValueError(
                f"a passage must have from 1 to 32,767 shingles, not {self.width}"
            )
        if self.min_collisions > self.hashes or not 0 < self.similarity <= 1:
            raise ValueError(f"no passage can match under {self}")

    @property
    def width(self) -> int:
        """The number of shingles in a passage."""
        return self.min_words - self.shingle_words + 1


def compact_windows(texts: pa.Array, config: PassageMatchConfig) -> np.ndarray:
    """Compute `WINDOW_DTYPE` records for each hash function over a non-empty text column."""
    buffers = []
    for chunk in chunk_slices(texts):
        words = TokenizedTexts(texts[chunk])
        shingles = mix64(words.windows(config.shingle_words))
        starts = words.bounds[:-1]
        ends = words.bounds[1:] - config.shingle_words
        for multiplier in mix64(np.arange(1, config.hashes + 1, dtype=np.uint64)) | 1:
            hashes = shingles * multiplier
            left, centre, right = cartesian_windows(hashes, starts, ends, config.width)
            text_idx = words.text_of(centre)
            extents = (
                np.minimum(side, config.width - 1)
                for side in (centre - left, right - centre)
            )
            # Minima are skewed towards small values, so rehash them for a uniform distribution.
            fields = [
                mix64(hashes[centre]),
                chunk.start + text_idx,
                centre - starts[text_idx],
                *extents,
            ]
            buffers.append(np.rec.fromarrays(fields, WINDOW_DTYPE).tobytes())
    return np.frombuffer(b"".join(buffers), WINDOW_DTYPE)


def cartesian_windows(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Return the rows `left, centre, right` for subtrees that span at least `width` positions.

    One tree is built for each inclusive range of `values` given by `starts` and `ends`. Values are
    compared by their upper 32 bits, and on ties the leftmost is the parent. All trees are built
    together, one level per pass.
    """
    sort_keys = values & ~LOW_32_MASK
    nodes = _window_minima(sort_keys, width)
    range_idx = starts.searchsorted(nodes, "right") - 1
    left, right = starts[range_idx], ends[range_idx]
    pending = nodes <= right
    windows = [np.empty((3, 0), np.int64)]
    while pending.any():
        left = left[pending]
        nodes = nodes[pending]
        right = right[pending]
        subtree_starts = np.flatnonzero(np.diff(left, prepend=-1))
        minima = np.minimum.reduceat(sort_keys[nodes], subtree_starts)
        is_root = sort_keys[nodes] == np.repeat(
            minima, np.diff(subtree_starts, append=len(nodes))
        )
        roots = np.concatenate([[-1], nodes[is_root], [len(values)]])
        roots_before = is_root.cumsum() - is_root
        left = np.maximum(left, roots[roots_before] + 1)
        right = np.where(is_root, right, np.minimum(right, roots[roots_before + 1] - 1))
        is_wide_enough = right - left + 1 >= width
        windows.append(np.stack([left, nodes, right])[:, is_wide_enough & is_root])
        pending = is_wide_enough & ~is_root
    return np.concatenate(windows, axis=1)


def _window_minima(sort_keys: np.ndarray, width: int) -> np.ndarray:
    """Return the indices of sliding-window minima, the only nodes whose subtrees can span `width`."""
    minima = sort_keys | np.arange(len(sort_keys), dtype=np.uint64)
    covered = 1
    while covered < width:
        stride = min(covered, width - covered)
        minima = np.minimum(minima[:-stride], minima[stride:])
        covered = covered + stride
    distinct_minima = np.append(minima[:1], minima[1:][minima[1:] != minima[:-1]])
    return (distinct_minima & LOW_32_MASK).view(np.int64)
