"""Token counting and encoding for byte-level BPE tokenizers, with a single-token fast path.

These tokenizers split text into pre-tokens and apply BPE merges to each. A pre-token that is in the
vocabulary usually encodes to exactly that token, but an earlier merge can prevent it, so each
vocabulary entry is first verified by encoding it on its own. Pre-tokens that match a verified entry
are resolved by lookup. Only the rest go through BPE, and the results are cached per worker.
"""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from worklens.llm.arrays import (
    BLOCK_BYTES,
    Lists,
    sizes_to_offsets,
    concat_ranges,
    slice_by_bytes,
    is_run_start,
)
from worklens.llm.characters import TextBlock, CharacterTable, split_texts
from worklens.llm.frames import doc_id, text_bytes, sanitise_text
from worklens.workers import WorkerSingleton

TOKEN_ID_DTYPE = np.dtype("<u4")

# Contraction suffixes that the byte-level split pattern keeps attached to an apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)

# Each distinct pre-token is looked up once per block, so larger blocks need fewer lookups overall.
_BLOCK_BYTES = 8 * BLOCK_BYTES

# A worker clears its BPE merge cache when it reaches roughly this size.
_MEMORY_BYTES = 160 * 2**20
_ENTRY_OVERHEAD_BYTES = 140


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON ``definition`` and a map of single-token strings to ids (``whole``)."""

    definition: str
    whole: dict[bytes, int]

    def encoders(self, spark: SparkSession) -> WorkerSingleton["Encoder"]:
        """Return a per-worker encoder. The broadcast size is bounded by the tokenizer file."""
        return WorkerSingleton(spark, Encoder, self.definition, self.whole)


def load_tokenizer_vocabulary(tokenizer_path: str) -> Vocabulary:
    """Load a ``tokenizers`` file and find the vocabulary entries that encode to a single token."""
    tokenizer = Tokenizer.from_str(Path(tokenizer_path).read_text(encoding="utf-8"))
    definition = tokenizer.to_str()
    _require_byte_level(json.loads(definition))
    char_to_byte = _byte_alphabet()
    model = tokenizer.model
    single_token_ids = {
        bytes(map(char_to_byte.get, token)): token_id
        for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
        if char_to_byte.keys() >= set(token)
        and [piece.id for piece in model.tokenize(token)] == [token_id]
    }
    return Vocabulary(definition, single_token_ids)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, without a shuffle.

    Counts match the ``tokenizers`` library without truncation, padding or added special tokens; a
    special token in the text counts as one. Null or empty texts have zero tokens, and long texts
    are counted in full. Null ids and duplicate rows are preserved, and other columns are ignored.
    """
    encoders = vocabulary.encoders(docs.sparkSession)

    @F.arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(encoders.get().count(texts))

    n_bytes = F.length(text_bytes()).cast("long").alias("n_bytes")
    return docs.select(
        doc_id(), n_bytes, count_tokens_udf(sanitise_text()).alias("n_tokens")
    )


class Encoder:
    """Per-worker tokenizer that produces token counts or ids for Arrow text arrays."""

    def __init__(self, definition: str, single_token_ids: dict[bytes, int]):
        tokenizer = Tokenizer.from_str(definition)
        added_tokens = tokenizer.get_added_tokens_decoder()
        special_token_ids = {
            token.content.encode(): token_id for token_id, token in added_tokens.items()
        }
        longest_first = sorted(special_token_ids, key=len, reverse=True)
        self._special = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if special_token_ids
            else None
        )
        self._whole = {
            token: token_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")
            for token, token_id in (single_token_ids | special_token_ids).items()
        }
        self._known = dict(self._whole)
        self._merged_bytes = 0
        self._merger = Tokenizer(tokenizer.model)
        self._merger.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self._kinds = CharacterTable(_classify_character, np.uint8)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        counts = np.zeros(len(texts), np.int64)
        for row_slice in slice_by_bytes(texts, _BLOCK_BYTES):
            sizes, offsets = split_texts(
                texts[row_slice], self._sizes, 2 * _BLOCK_BYTES
            )
            counts[row_slice] = np.diff(sizes_to_offsets(sizes)[offsets])
        return counts

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, Lists]]:
        """Encode texts in batches, yielding each row slice with its token ids."""
        for row_slice in slice_by_bytes(texts, _BLOCK_BYTES):
            yield row_slice, split_texts(texts[row_slice], self._ids, 2 * _BLOCK_BYTES)

    def _sizes(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        starts, dict_indices, ids = self._look_up(block)
        return ids.sizes[dict_indices], starts

    def _ids(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        starts, dict_indices, ids = self._look_up(block)
        sizes = ids.sizes[dict_indices]
        return ids.values[concat_ranges(ids.offsets[dict_indices], sizes)], np.repeat(
            starts, sizes
        )

    def _look_up(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray, Lists]:
        """Return pre-token starts, their dictionary indices, and token ids per dictionary entry."""
        char_offsets = np.flatnonzero((block.data & 0xC0) != 0x80)
        starts = self._starts(block, char_offsets)
        offsets = np.append(char_offsets[starts], len(block.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(block.data)]
        dict_array = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()

        distinct_pre_tokens = dict_array.dictionary.to_numpy(
            zero_copy_only=False
        ).tolist()
        packed_ids = list(map(self._known.get, distinct_pre_tokens))
        cache_misses = [index for index, ids in enumerate(packed_ids) if ids is None]
        for index, ids in zip(
            cache_misses,
            self._merge([distinct_pre_tokens[index] for index in cache_misses]),
        ):
            packed_ids[index] = ids
        sizes = (
            np.fromiter(map(len, packed_ids), np.int64, len(packed_ids))
            // TOKEN_ID_DTYPE.itemsize
        )
        ids = Lists(
            np.frombuffer(b"".join(packed_ids), TOKEN_ID_DTYPE), sizes_to_offsets(sizes)
        )
        return starts, dict_array.indices.to_numpy(), ids

    def _starts(self, block: TextBlock, char_offsets: np.ndarray) -> np.ndarray:
        """Find pre-token starts. A special token is one pre-token and splits the text around it."""
        spans = []
        if self._special and self._special.search(block.data):
            text_bounds = pairwise(
                np.append(char_offsets, len(block.data))[block.edges].tolist()
            )
            spans = [
                m.span()
                for bounds in text_bounds
                for m in self._special.finditer(block.data, *bounds)
            ]
        special_spans = np.searchsorted(char_offsets, spans).reshape(-1, 2)
        is_boundary = block.edges.copy()
        is_boundary[special_spans] = True
        is_start = _is_pre_token_start(
            block.points, self._kinds[block.points], is_boundary
        )
        is_start[
            concat_ranges(
                special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
            )
        ] = False
        return np.flatnonzero(is_start)

    def _merge(self, pre_tokens: list[bytes]) -> list[bytes]:
        """Apply BPE merges to pre-tokens that missed the lookup, and cache the resulting ids."""
        words = [pre_token.decode() for pre_token in pre_tokens]
        encoding = self._merger.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        sizes = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))
        data = np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
        packed_ids = [
            data[a:b]
            for a, b in pairwise(
                sizes_to_offsets(sizes * TOKEN_ID_DTYPE.itemsize).tolist()
            )
        ]

        self._known.update(zip(pre_tokens, packed_ids))
        self._merged_bytes += (
            len(data) + sum(map(len, words)) + _ENTRY_OVERHEAD_BYTES * len(words)
        )
        if self._merged_bytes > _MEMORY_BYTES:
            self._known, self._merged_bytes = dict(self._whole), 0
        return packed_ids


def _is_pre_token_start(
    code_points: np.ndarray, char_classes: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of the characters that start a pre-token under the byte-level split pattern."""
    is_start = is_boundary.copy()
    is_start[:-1] |= is_run_start(char_classes)

    # Split off a whitespace run's last character; if it is a space, it prefixes the next pre-token.
    is_whitespace = char_classes == _SPACE
    is_last_whitespace = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
    is_start[:-2] |= is_last_whitespace
    is_start[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start[:-1]


def _classify_character(character: str) -> int:
    """Classify a character using ``tokenizers``, as its Unicode tables may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _SPACE


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes: identity for visible bytes, U+0100 onwards for others."""
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped_bytes = [byte for byte in range(256) if byte not in visible_bytes]
    return {chr(byte): byte for byte in visible_bytes} | {
        chr(256 + index): byte for index, byte in enumerate(remapped_bytes)
    }


def _require_byte_level(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    checks = {
        "is not byte-level BPE": (model["type"], pre_tokenizer.get("type"))
        != ("BPE", "ByteLevel"),
        "normalises its input": definition["normalizer"]
        or pre_tokenizer.get("add_prefix_space"),
        "has no split pattern": not pre_tokenizer.get("use_regex"),
        "drops merges or marks word parts": any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        ),
        "has added tokens that depend on their surroundings": any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    }
    for reason, failed in checks.items():
        if failed:
            raise ValueError(
                f"The shortcut cannot be proven for a tokenizer that {reason}"
            )
