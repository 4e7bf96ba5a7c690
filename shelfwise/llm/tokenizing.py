"""Executor-side tokenization of text columns using a `tokenizers` file.

Any such file is supported. Byte-level BPE has two optimizations that produce identical ids several
times faster: each distinct word is tokenized once, and `tiktoken` performs the merges.
"""

import json
import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from shelfwise.llm.vectors import numpy_to_binary_column, bounds_of, column_to_numpy
from shelfwise.llm.words import SPACE

# The byte-level pre-tokenization regex, and the bytes that byte-level vocabularies do not remap.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Matches short texts in Unicode blocks that both libraries classify alike in every Unicode version.
FAST_PATH_PATTERN = re.compile(r"[\u0000-\u07FF\u2000-\u206F]{0,20000}")
# Lookup table of the bytes that cannot start a whitespace character in UTF-8.
IS_WORD_START_BYTE = ~np.isin(
    np.arange(256), [*range(SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3]
)
WORDS_PER_CALL = 256


def load_vocabulary(path: str) -> SimpleNamespace:
    """Load a tokenizer file as a broadcastable vocabulary for `tokenize`, with its `highest_id`."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(tokenizer.to_str())
    highest_id = max(tokenizer.get_vocab().values())
    vocabulary = SimpleNamespace(
        tokenizer=tokenizer, highest_id=highest_id, twin=None, sizes=None
    )
    if _is_plain_byte_bpe(config):
        unprintable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
        unicode_to_byte = dict(enumerate(unprintable, 0x100))
        vocab_items = config["model"]["vocab"].items()
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        ranks = {
            token.translate(unicode_to_byte).encode("latin-1"): token_id
            for token, token_id in vocab_items
            if token not in added_tokens
        }
        vocabulary.twin = tiktoken.Encoding(
            path,
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=added_tokens,
        )
        token_sizes = map(len, [*ranks, *map(str.encode, added_tokens)])
        vocabulary.sizes = np.bincount(
            [*ranks.values(), *added_tokens.values()], [*token_sizes]
        ).astype(np.int32)
    return vocabulary


def tokenize(
    texts: pa.Array, vocabulary: SimpleNamespace
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token ids of all texts as one flat array, and the offsets of each text in it."""
    if vocabulary.twin is None:
        return _tokenize_individually(texts, vocabulary)
    data, text_bounds = column_to_numpy(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_bounds] = is_boundary[_find_spaces_before_words(data)] = True
    split_offsets = np.flatnonzero(is_boundary)
    words = numpy_to_binary_column(data, split_offsets).dictionary_encode()

    # Batch the distinct words by concatenating them wherever that cannot change their token ids.
    distinct_words, word_bounds = column_to_numpy(words.dictionary)
    can_concat = np.isin(
        word_bounds[:-1], _find_spaces_before_words(distinct_words)
    ) & (np.diff(word_bounds) > 1)
    can_concat[::WORDS_PER_CALL] = False
    word_batches = numpy_to_binary_column(
        distinct_words, word_bounds[np.append(~can_concat, True)]
    )
    ids, _ = _tokenize_individually(word_batches, vocabulary)
    id_bounds = bounds_of(vocabulary.sizes[ids]).searchsorted(word_bounds)

    ids, id_bounds = column_to_numpy(
        numpy_to_binary_column(ids, id_bounds).take(words.indices), ids.dtype
    )
    return ids, id_bounds[split_offsets.searchsorted(text_bounds)]


def _is_plain_byte_bpe(config: dict) -> bool:
    """Return whether texts are split only by `SPLIT_PATTERN` and token ids follow merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer["use_regex"]
    ):
        return False
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer["add_prefix_space"],
        model["dropout"],
    ]
    unsupported_options += [
        model["continuing_subword_prefix"],
        model["end_of_word_suffix"],
    ]
    for token in config["added_tokens"]:
        unsupported_options += [
            " " in token["content"],
            token["lstrip"],
            token["rstrip"],
            token["single_word"],
        ]
    added_ids = {token["id"] for token in config["added_tokens"]}
    merged_ids = sorted(
        {token_id for token, token_id in model["vocab"].items() if len(token) > 1}
        - added_ids
    )
    return not any(unsupported_options) and merged_ids == [
        model["vocab"][a + b] for a, b in model["merges"]
    ]


def _find_spaces_before_words(data: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces that are guaranteed to precede a non-whitespace character."""
    spaces = np.flatnonzero(data[:-1] == SPACE)
    return spaces[IS_WORD_START_BYTE[data[spaces + 1]]]


def _tokenize_individually(
    texts: pa.Array, vocabulary: SimpleNamespace
) -> tuple[np.ndarray, np.ndarray]:
    ids_per_text = []
    for raw in pc.fill_null(texts.cast(pa.binary()), b"").to_pylist():
        text = raw.decode(errors="replace")
        if vocabulary.twin and FAST_PATH_PATTERN.fullmatch(text):
            ids_per_text.append(
                vocabulary.twin.encode_to_numpy(text, allowed_special="all")
            )
        else:
            (encoded,) = vocabulary.tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            ids_per_text.append(np.array(encoded.ids, np.uint32))
    return np.concatenate([np.empty(0, np.uint32), *ids_per_text]), bounds_of(
        list(map(len, ids_per_text))
    )
