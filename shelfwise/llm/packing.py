"""Sequence packing in Hilbert curve order, so documents with similar words share a sequence."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.arrays import GOLDEN_GAMMA, mix64
from shelfwise.llm.tokens import Encoding, cut_into_sequences
from shelfwise.llm.vectors import chunk_slices
from shelfwise.llm.words import TokenizedTexts

FEATURE_BITS = 32
KEY_BITS = 60
# The logistic function with this slope approximates the standard normal CDF to within 0.01.
LOGISTIC_SLOPE = 1.702


def pack_along_curve(
    docs: DataFrame,
    encoding: Encoding,
    seq_length: int = 1024,
    dimensions: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Sort documents by `hilbert_sort_key` and pack them into sequences of `seq_length` tokens.

    Returns the segments from `cut_into_sequences`, so only the final sequence needs padding. Ties
    are broken by `doc_id`, which spreads a large group of duplicates across many tasks. Every row
    is packed, including duplicates and rows with no id. Null or empty text gives just the end token.
    """
    return cut_into_sequences(
        docs, encoding, seq_length, [hilbert_sort_key(F.col("text"), dimensions, seed)]
    )


def assemble_sequences(
    segments: DataFrame, encoding: Encoding, seq_length: int = 1024
) -> DataFrame:
    """Concatenate segments into `(sequence_id, n_tokens, doc_ids, offsets, ids)` rows.

    `ids` is zero-padded to `seq_length` tokens. A segment with no document id has a null in
    `doc_ids`. Empty input returns no sequences.
    """
    sorted_segments = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        segments.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_segments.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.rpad(token_ids, seq_length * encoding.id_bytes, F.lit(b"\0")).alias(
                "ids"
            ),
        )
    )


def hilbert_sort_key(text: Column, dimensions: int = 4, seed: int = 0) -> Column:
    """Return the Hilbert index of a random projection of the text's hashed words."""
    if not 2 <= dimensions <= KEY_BITS:
        raise ValueError(f"dimensions must be from 2 to {KEY_BITS}, not {dimensions}")
    bits_per_axis = KEY_BITS // dimensions
    axis_seeds = np.random.default_rng(seed).integers(0, 2**64, dimensions, np.uint64)

    @F.arrow_udf("long")
    def compute_key(texts: pa.Array) -> pa.Array:
        points = np.hstack(
            [
                _project(TokenizedTexts(texts[rows]), axis_seeds)
                for rows in chunk_slices(texts)
            ]
        )
        cdf_values = (1 + np.tanh(LOGISTIC_SLOPE / 2 * points)) / 2
        return pa.array(
            hilbert_index(
                (cdf_values * (2**bits_per_axis - 1)).astype(np.int64), bits_per_axis
            )
        )

    return compute_key(text)


def _project(words: TokenizedTexts, axis_seeds: np.ndarray) -> np.ndarray:
    """Randomly project texts to approximately standard normal coordinates, one row per axis.

    Each text is an L2-normalized vector of hashed words, weighted by the square root of their term
    frequency. The projection matrix is never materialized: each entry hashes the word and the axis.
    """
    text_indices = np.repeat(
        np.arange(len(words.counts), dtype=np.uint64), words.counts
    )
    keys, counts = np.unique_counts(
        text_indices << FEATURE_BITS | words.hashes() >> (64 - FEATURE_BITS)
    )
    text_indices, features = (keys >> FEATURE_BITS).view(
        np.int64
    ), keys % 2**FEATURE_BITS * GOLDEN_GAMMA
    weights = np.sqrt(3 * counts / words.counts[text_indices]) / 2**63
    projection = (
        mix64(features + axis_seed).view(np.int64) for axis_seed in axis_seeds
    )
    return np.stack(
        [
            np.bincount(text_indices, weights * row, len(words.counts))
            for row in projection
        ]
    )


def hilbert_index(coords: np.ndarray, bits_per_axis: int) -> np.ndarray:
    """Return the Hilbert index of each column of grid coordinates (Skilling, 2004)."""
    coords = coords.copy()
    for level in range(bits_per_axis - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in coords:
            reflect = axis >> level & 1 == 1
            swap = np.where(reflect, 0, (coords[0] ^ axis) & low_mask)
            coords[0] ^= np.where(reflect, low_mask, swap)
            axis ^= swap
    # The interleaved bits are the Gray code of the index.
    index = np.zeros(coords.shape[1], np.int64)
    for level in range(bits_per_axis - 1, -1, -1):
        for axis in coords:
            index = index << 1 | (index ^ axis >> level) & 1
    return index
