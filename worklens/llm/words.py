"""Tokenisation of text into 64-bit hashes of words and word n-grams.

A word is a lowercased run of letters, digits and combining marks. Chinese and Japanese are written
without spaces, so each of their characters is treated as a separate word.
"""

import unicodedata

import numpy as np
import pyarrow as pa

from worklens.llm.arrays import (
    BLOCK_BYTES,
    HASH_MULTIPLIER,
    Lists,
    RollingHasher,
    mix_hashes,
    sizes_to_offsets,
    concat_ranges,
)
from worklens.llm.characters import TextBlock, CharacterTable, split_texts

_UNSPACED_SCRIPTS = ("CJK", "HIRAGANA", "KATAKANA")
_SINGLE_CHAR_TOKEN_FLAG = 2**21


def _folded(character: str) -> int:
    """Return the lowercase code point, flagged if a single-character token; 0 if a non-word character."""
    if unicodedata.category(character)[0] not in "LMN":
        return 0
    is_single_char_token = unicodedata.name(character, "").startswith(_UNSPACED_SCRIPTS)
    return ord(character.lower()[0]) + _SINGLE_CHAR_TOKEN_FLAG * is_single_char_token


class HashingTokenizer:
    """Converts texts to word hashes. Create one instance per task and reuse it across batches."""

    def __init__(self):
        self._folded = CharacterTable(_folded, np.uint32)
        self._hash = RollingHasher()

    def __call__(self, texts: pa.Array) -> Lists:
        return split_texts(texts, self._words, 2 * BLOCK_BYTES)

    def _words(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        codes = self._folded[block.points]
        is_word_char = codes > 0
        is_single_char_token = codes >= _SINGLE_CHAR_TOKEN_FLAG
        is_boundary = block.edges[:-1] | is_single_char_token
        is_boundary[1:] |= ~is_word_char[:-1] | is_single_char_token[:-1]
        starts = np.flatnonzero(is_word_char & is_boundary)
        return self._hash(codes, starts, np.append(starts, len(codes))[1:]), starts


def hash_ngrams(words: Lists, n: int) -> Lists:
    """Hash every sequence of ``n`` consecutive words in each text, preserving order."""
    return hash_skipgrams(words, tuple(range(n)))


def hash_skipgrams(words: Lists, positions: tuple[int, ...]) -> Lists:
    """Like ``hash_ngrams``, for words at ascending relative ``positions``; (0, 2) skips one word."""
    count = max(len(words.values) - positions[-1], 0)
    hashes = np.full(count, sum(1 << position for position in positions), np.uint64)
    for position in positions:
        hashes *= HASH_MULTIPLIER
        hashes += words.values[position : position + count]
    sizes = np.maximum(words.sizes - positions[-1], 0)
    return Lists(
        mix_hashes(hashes[concat_ranges(words.offsets[:-1], sizes)]),
        sizes_to_offsets(sizes),
    )
