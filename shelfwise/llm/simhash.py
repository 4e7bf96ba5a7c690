"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.documents import (
    DOC_KEY,
    MISSING_ID,
    join_findings,
    wrap_with_doc_key,
    unwrap_rows,
)
from shelfwise.llm.hamming_search import find_spanning_edges
from shelfwise.llm.slice_hashes import hash_slices
from shelfwise.llm.storage import step
from shelfwise.llm.vectors import bounds_of, chunk_slices, concat_ranges
from shelfwise.llm.words import SPACE, TokenizedTexts
from shelfwise.operators.graph import connected_components
from shelfwise.plans.joins import skew_safe_join
from shelfwise.plans.ranking import require_positive

SEED = 42


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Add `fingerprint` and `component_id` (the lowest `doc_id` in the row's group) to every row.

    Groups are the connected components of fingerprints within a Hamming distance of `max_distance`;
    the search is exact. Null, empty and blank texts all have fingerprint 0 and so share a group.
    Long texts are not truncated, and duplicate rows get the same result. Rows with a null id are
    grouped normally, and a group containing only such rows has a null `component_id`.
    """
    keyed_docs = wrap_with_doc_key(docs)
    return unwrap_rows(
        join_findings(
            keyed_docs,
            _assign_duplicate_groups(keyed_docs, shingle_words, max_distance),
        ),
        fingerprint=F.col("bits"),
        component_id=F.nullif("keeper.id", F.lit(MISSING_ID)),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with the lowest `doc_id`, per `find_near_duplicate_groups` group."""
    keyed_docs = wrap_with_doc_key(docs)
    canonical = _assign_duplicate_groups(
        keyed_docs, shingle_words, max_distance
    ).filter(F.col("keeper") == F.struct(*DOC_KEY))
    return unwrap_rows(
        join_findings(keyed_docs, canonical, "left_semi").dropDuplicates(DOC_KEY)
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Shingles are space-joined words,
    weighted by frequency. A text with fewer than `shingle_words` words is a single shingle.
    """
    require_positive(shingle_words=shingle_words)

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_fingerprints(TokenizedTexts(texts[chunk]), shingle_words)
            for chunk in chunk_slices(texts)
        ]
        return pa.array(np.concatenate(fingerprints))

    return simhash(text)


def _assign_duplicate_groups(
    keyed_docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return `(*DOC_KEY, bits, keeper)`, where `keeper` is the lowest `DOC_KEY` in the group."""
    fingerprints = keyed_docs.select(
        *DOC_KEY, fingerprint(F.col("row.text"), shingle_words).alias("bits")
    )
    fingerprints = step(fingerprints.distinct())
    # Deduplicate fingerprints so each is searched once, however many documents share it.
    unique_fingerprints = step(
        fingerprints.groupBy("bits").agg(F.min(F.struct(*DOC_KEY)).alias("first"))
    )
    components = connected_components(
        find_spanning_edges(unique_fingerprints.select("bits"), max_distance)
    )
    members = step(
        unique_fingerprints.join(
            components.withColumnRenamed("node", "bits"), "bits", "left"
        ).withColumn("component", F.coalesce("component", "bits"))
    )
    canonical_keys = members.groupBy("component").agg(F.min("first").alias("keeper"))
    return fingerprints.join(
        skew_safe_join(members, canonical_keys, "component").select("bits", "keeper"),
        "bits",
    )


def _compute_fingerprints(words: TokenizedTexts, shingle_words: int) -> np.ndarray:
    folded = np.frombuffer(words.folded, np.uint8)
    keep_mask = folded != SPACE
    keep_mask[words.ends] = True
    normalized = folded[keep_mask].tobytes()
    word_offsets = bounds_of(words.ends - words.starts + 1)

    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    shingle_starts = concat_ranges(words.bounds[:-1], shingle_counts)
    shingle_ends = shingle_starts + np.minimum(words.counts, shingle_words).repeat(
        shingle_counts
    )
    hashes = hash_slices(
        normalized, word_offsets[shingle_starts], word_offsets[shingle_ends] - 1, SEED
    )

    # Building a histogram per hash byte and expanding it to bit counts is cheaper than 64 sums.
    bin_offsets = np.repeat(np.arange(len(shingle_counts)) << 8, shingle_counts)
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(shingle_counts) << 8).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
