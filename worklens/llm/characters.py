"""Block-wise splitting of a text column into words or tokens."""

import re
import sys
from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from worklens.llm.arrays import Lists, bytes_from_arrow, sizes_to_offsets

# No word or token spans the boundary between a visible ASCII character and a following space.
_SAFE_SPLIT_PATTERN = re.compile(rb"(?<=[!-~]) ")


class TextBlock(NamedTuple):
    """A contiguous block of text, as UTF-8 ``data`` and as code ``points``.

    ``edges`` is a boolean mask over the positions before, between and after the characters. It is
    true at both ends of the block and at every boundary between texts.
    """

    data: np.ndarray
    points: np.ndarray
    edges: np.ndarray


def split_texts(
    texts: pa.Array,
    tokenise: Callable[[TextBlock], tuple[np.ndarray, np.ndarray]],
    block_bytes: int,
) -> Lists:
    """Apply ``tokenise`` block by block and return the tokens of each text.

    ``tokenise`` returns a block's tokens and their starting character offsets. Long texts are
    split at spaces, so only the output grows with text length.
    """
    data = bytes_from_arrow(texts).values
    text_offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy())
    targets = range(block_bytes, len(data), block_bytes)
    splits = [
        m.start()
        for pos in targets
        if (m := _SAFE_SPLIT_PATTERN.search(data, pos, pos + block_bytes))
    ]

    token_blocks = []
    offsets = np.zeros(len(text_offsets), np.int64)
    for start, end in pairwise([0, *splits, len(data)]):
        code_points = np.frombuffer(
            str(data[start:end], "utf-8").encode("utf-32-le"), np.uint32
        )
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[text_offsets.clip(0, len(code_points))] = True
        tokens, token_starts = tokenise(
            TextBlock(data[start:end], code_points, is_boundary)
        )
        token_blocks.append(tokens)
        offsets += np.searchsorted(token_starts, text_offsets)
        text_offsets = text_offsets - len(code_points)
    return Lists(np.concatenate(token_blocks), offsets)


class CharacterTable:
    """A lookup table from code point to integer, populated lazily on first access."""

    def __init__(self, value_fn: Callable[[str], int], dtype: type[np.unsignedinteger]):
        self._describe = value_fn
        self._plus_one = np.zeros(sys.maxunicode + 1, dtype)

    def __getitem__(self, code_points: np.ndarray) -> np.ndarray:
        values = self._plus_one.take(code_points)
        if not values.all():
            for code_point in np.unique(code_points[values == 0]).tolist():
                self._plus_one[code_point] = self._describe(chr(code_point)) + 1
            values = self._plus_one.take(code_points)
        values -= 1
        return values
