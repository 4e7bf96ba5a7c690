"""Vectorized word tokenization and hashing on UTF-8 bytes."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.arrays import GOLDEN_GAMMA, mix64
from shelfwise.llm.vectors import bounds_of, chunk_slices, column_to_numpy

SPACE = 0x20


def _build_translation_table(separators: Iterable[int]) -> bytes:
    separators = bytes(separators)
    return bytes.maketrans(separators, b" " * len(separators)).lower()


# Translation tables that lowercase A-Z and replace every separator with a space.
WHITESPACE_TABLE = _build_translation_table(b" \t\n\v\f\r")
NON_ALPHANUMERIC_TABLE = _build_translation_table(
    byte for byte in range(0x80) if not chr(byte).isalnum()
)
NON_ALPHA_TABLE = _build_translation_table(
    byte for byte in range(0x80) if not chr(byte).isalpha()
)


class TokenizedTexts:
    """A text column tokenized into words, indexed consecutively across rows.

    Word `i` is `folded[starts[i]:ends[i]]`, and text `t` contains the words in the range
    `[bounds[t], bounds[t + 1])`. Null texts have no words.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes = WHITESPACE_TABLE):
        padded_texts = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        data, self.text_starts = column_to_numpy(padded_texts)
        self.folded = data.tobytes().translate(translation_table)
        is_word_byte = np.frombuffer(self.folded, np.uint8) != SPACE
        word_boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts = word_boundaries[::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.bounds = self.starts.searchsorted(self.text_starts)
        self.counts = np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return self.bounds.searchsorted(word_indices, "right") - 1

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing it in 8-byte chunks."""
        chunk_counts = (self.ends - self.starts + 7) >> 3
        chunk_offsets = bounds_of(chunk_counts)
        byte_offsets = np.repeat(
            self.starts - 8 * chunk_offsets[:-1], chunk_counts
        ) + np.arange(0, 8 * chunk_offsets[-1], 8)
        remaining_bytes = (np.repeat(self.ends, chunk_counts) - byte_offsets).view(
            np.uint64
        )
        uint64_view = np.ndarray(
            len(self.folded), "<u8", self.folded + bytes(8), strides=1
        )
        chunks = uint64_view[byte_offsets] << (8 * (8 - np.minimum(remaining_bytes, 8)))
        prefix_sums = np.append(
            np.uint64(0), mix64(chunks + remaining_bytes * GOLDEN_GAMMA).cumsum()
        )
        return np.diff(prefix_sums[chunk_offsets])

    def growing_windows(self, max_n: int) -> Iterator[np.ndarray]:
        """Yield the hashes of the n-grams starting at each word, for n from 1 to `max_n`.

        N-grams that start near the end of a text cross into the next text and are not valid.
        """
        ngram_hashes = word_hashes = self.hashes()
        yield ngram_hashes
        for offset in range(1, max_n):
            ngram_hashes = ngram_hashes[:-1] * GOLDEN_GAMMA + word_hashes[offset:]
            yield ngram_hashes

    def windows(self, n: int) -> np.ndarray:
        """Return the n-gram hashes for exactly `n` words. See `growing_windows` for caveats."""
        *_, ngram_hashes = self.growing_windows(n)
        return ngram_hashes


def remove_word_spans(
    text: Column, spans: Column, translation_table: bytes = WHITESPACE_TABLE
) -> Column:
    """Remove sorted, non-overlapping `(start, end)` spans of word indices from `text`.

    Separators inside a span are removed too. The surrounding text is left unchanged.
    """

    @F.arrow_udf("string")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = []
        for chunk in chunk_slices(texts):
            words = TokenizedTexts(texts[chunk], translation_table)
            originals = texts[chunk].cast(pa.binary()).to_pylist()
            for row_index, (original, row_spans) in enumerate(
                zip(originals, spans[chunk].to_pylist())
            ):
                word_offset = words.bounds[row_index]
                byte_offset = words.text_starts[row_index]
                fragments, cursor = [], 0
                for span in row_spans:
                    fragments.append(
                        original[
                            cursor : words.starts[word_offset + span["start"]]
                            - byte_offset
                        ]
                    )
                    cursor = words.ends[word_offset + span["end"] - 1] - byte_offset
                results.append(
                    b"".join([*fragments, original[cursor:]]) if row_spans else None
                )
        return pa.array(results, pa.binary()).view(pa.string())

    return F.coalesce(remove_spans(F.when(F.size(spans) > 0, text), spans), text)
