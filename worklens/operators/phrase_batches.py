"""Tokenisation and similarity scoring for a single Arrow batch of texts within a task.

Tokenisation is defined only here, so it is consistent across all plans. Words and phrases repeat
heavily, so batches are dictionary-encoded: string operations run on the distinct values and
everything else works on their integer codes.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Word characters: Unicode letters, marks and decimal digits.
WORD_CHARACTERS = r"\p{L}\p{M}\p{Nd}"
DIGITS = r"\p{Nd}+"

# Sentinel token that marks a phrase boundary during tokenisation. It cannot be part of a word.
PHRASE_BREAK = ";"

COMPACT_LABEL_LENGTH = 100

# Target slice size. Tokenising and scoring use many times more memory than the input text.
SLICE_BYTES = 2**20

_WORD_SEPARATOR_PATTERN = f"[^{WORD_CHARACTERS}]+"


def to_numpy_mask(mask: pa.BooleanArray) -> np.ndarray:
    """Convert an Arrow boolean array to a NumPy mask. The array must not contain nulls."""
    return mask.to_numpy(zero_copy_only=False)


def to_list_array(values: pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from values and start offsets. The final offset ends the last list."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices covering the column, each under ``SLICE_BYTES`` excluding its last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    byte_offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    boundaries = np.flatnonzero(np.diff(byte_offsets // SLICE_BYTES)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split each batch into smaller batches by applying ``iter_text_slices`` to ``column``."""
    return (
        batch[rows] for batch in batches for rows in iter_text_slices(batch[column])
    )


def lower_case(texts: pa.Array) -> pa.Array:
    """Apply full Unicode lower-casing. Arrow's per-character mapping is wrong for İ and Σ."""
    texts = texts.cast(pa.string()).fill_null("")
    needs_fallback = pc.match_substring_regex(texts, "[İΣ]")
    fallback = pa.array(
        [text.lower() for text in texts.filter(needs_fallback).to_pylist()], pa.string()
    )
    return pc.replace_with_mask(pc.utf8_lower(texts), needs_fallback, fallback)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split texts into lower-cased words. Leading or trailing punctuation gives an empty string."""
    return pc.split_pattern_regex(lower_case(texts), _WORD_SEPARATOR_PATTERN)


class CodedTexts(NamedTuple):
    """A dictionary-encoded batch of lower-cased texts, where ``codes`` index into ``lexicon``.

    The tokens of all texts form one flat array, with punctuation replaced by ``PHRASE_BREAK``.
    ``starts`` holds the start offset of each text, followed by the end offset of the last one.
    """

    lexicon: pa.Array
    codes: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "CodedTexts":
        """Split texts on spaces, then split each distinct token into words and phrase breaks."""
        tokens = pc.split_pattern(texts.cast(pa.string()).fill_null(""), " ")
        encoded_tokens = tokens.flatten().dictionary_encode()

        lowered = lower_case(encoded_tokens.dictionary)
        delimited = pc.replace_substring_regex(
            lowered, _WORD_SEPARATOR_PATTERN, f" {PHRASE_BREAK} "
        )
        subtokens = pc.split_pattern(delimited, " ")
        non_empty = np.flatnonzero(to_numpy_mask(pc.not_equal(subtokens.flatten(), "")))
        encoded_subtokens = subtokens.flatten().take(non_empty).dictionary_encode()

        token_codes = to_list_array(
            encoded_subtokens.indices, np.searchsorted(non_empty, subtokens.offsets)
        )
        token_codes = token_codes.take(encoded_tokens.indices)
        starts = token_codes.offsets.take(tokens.offsets).to_numpy()
        return cls(
            encoded_subtokens.dictionary, token_codes.flatten().to_numpy(), starts
        )

    def breaks(self, stop_words: pa.Array) -> np.ndarray:
        """Return a mask over ``codes`` that is true for punctuation and stop words."""
        is_break = pc.or_(
            pc.is_in(self.lexicon, stop_words), pc.equal(self.lexicon, PHRASE_BREAK)
        )
        return to_numpy_mask(is_break).take(self.codes)

    def words(self, stop_words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return word codes in order and their text indices, skipping breaks and stop words."""
        is_word = ~self.breaks(stop_words)
        text_indices = np.repeat(
            np.arange(len(self.starts) - 1, dtype=np.int32), np.diff(self.starts)
        )
        return self.codes[is_word], text_indices[is_word]


def split_phrases(texts: pa.Array, stop_words: pa.Array) -> pa.ListArray:
    """Split each text into lower-cased phrases, in order. A null text gives an empty list.

    A phrase is a maximal sequence of words, excluding stop words, separated only by spaces. This
    is the candidate extraction step of RAKE (Rose, Engel, Cramer and Cowley, 2010).
    """
    encoded = CodedTexts.of(texts)
    is_break = encoded.breaks(stop_words)

    # A phrase starts after a break or at the start of a text.
    is_phrase_start = np.append(True, is_break)
    is_phrase_start[encoded.starts] = True

    word_indices = np.flatnonzero(~is_break)
    phrase_offsets = np.flatnonzero(is_phrase_start[word_indices])
    words = encoded.lexicon.take(encoded.codes[word_indices])
    phrase_words = to_list_array(words, np.append(phrase_offsets, len(words)))
    text_offsets = np.searchsorted(word_indices[phrase_offsets], encoded.starts)
    return to_list_array(pc.binary_join(phrase_words, " "), text_offsets)


def normalize_chunk_labels(phrases: pa.Array, compact: bool) -> pa.Array:
    """Normalise lower-cased phrases for storage by removing digits and trimming whitespace.

    With ``compact``, digits are kept and the label is truncated instead. In both cases the score
    still refers to the full phrase.
    """
    if compact:
        return pc.utf8_slice_codeunits(
            pc.utf8_trim_whitespace(phrases), 0, COMPACT_LABEL_LENGTH
        )
    return pc.utf8_trim_whitespace(pc.replace_substring_regex(phrases, DIGITS, ""))


def compute_cosine_similarities(
    texts: pa.ListArray,
    vocabulary: pa.Array,
    embeddings: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Return the cosine similarity between each text's summed word vectors and each target.

    The result is NaN if either vector is zero. ``embeddings`` has one row per dimension and one
    column per ``vocabulary`` entry. Processing one dimension at a time keeps memory proportional
    to the batch size and makes a phrase's score bit-identical regardless of batching.
    """
    word_ids = pc.index_in(texts.flatten(), vocabulary)
    text_indices = pc.list_parent_indices(texts).filter(word_ids.is_valid()).to_numpy()
    word_ids = word_ids.drop_null().to_numpy().astype(np.intp)
    squared_norms = np.zeros(len(texts))
    dot_products = np.zeros((len(texts), len(targets)))
    for word_components, target_components in zip(embeddings, targets.T):
        text_components = np.bincount(
            text_indices, word_components[word_ids], len(texts)
        )
        squared_norms += text_components * text_components
        dot_products += text_components[:, None] * target_components
    norms = np.sqrt(squared_norms)[:, None] * np.linalg.norm(targets, axis=1)
    similarities = np.divide(
        dot_products, norms, out=np.full_like(dot_products, np.nan), where=norms > 0
    )
    return np.clip(similarities, -1.0, 1.0)
