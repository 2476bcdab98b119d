"""Sequence alignment over word hashes: banded edit distance and Smith-Waterman local alignment."""

from typing import NamedTuple

import numpy as np

from worklens.llm.arrays import Lists, common_prefix_lengths

MATCH, MISMATCH, GAP = 2, -1, -1

# Each local alignment cell is packed as score * _SCORE_UNIT + start word index.
_SCORE_UNIT = 2**32
_OUT_OF_BAND = -(2**40)

# Beyond this many edits the bit-vector algorithm is faster, for sequences within the word limit.
_FEW_EDITS, _BIT_VECTOR_WORDS = 24, 2**13


def banded_edit_distances(left: Lists, right: Lists, limits: np.ndarray) -> np.ndarray:
    """Return the edit distance of each sequence pair, or -1 if it exceeds the pair's limit.

    Uses Ukkonen's algorithm (1985), vectorised over all pairs. It tracks the furthest row reached
    on each diagonal after 0, 1, 2... edits, within the band that can still reach the end, so
    near-duplicates take close to linear time. The cost is quadratic in the number of edits, so
    pairs that need many fall back to ``_bit_vector_distance``.
    """
    words = np.concatenate([left.values, right.values])
    n_rows, n_cols = left.sizes, right.sizes
    distances = np.full(len(n_rows), -1)
    pairs = np.flatnonzero(np.abs(n_cols - n_rows) <= limits)
    frontier = np.zeros((len(pairs), 1), np.int64)
    edits = 0
    while len(pairs):
        height, width, limit = (
            values[pairs, None] for values in (n_rows, n_cols, limits)
        )
        diags = np.arange(-edits, edits + 1)
        max_row = np.minimum(height, width - diags)
        diag_gap = np.abs(width - height - diags)
        in_band = (diag_gap <= limit - edits) & (diags >= -height) & (max_row >= 0)
        frontier = np.where(in_band, np.minimum(frontier, max_row), _OUT_OF_BAND)

        pair_idx, diag_idx = np.nonzero(in_band)
        row = frontier[in_band]
        left_pos = left.offsets[pairs[pair_idx]] + row
        right_pos = (
            len(left.values) + right.offsets[pairs[pair_idx]] + row + diags[diag_idx]
        )
        frontier[in_band] += common_prefix_lengths(
            words, left_pos, right_pos, max_row[in_band] - row
        )

        is_done = ((diag_gap == 0) & (frontier == height)).any(axis=1)
        distances[pairs[is_done]] = edits
        is_active = ~is_done & (limit[:, 0] > edits)
        if edits == _FEW_EDITS:
            use_bit_vector = is_active & (height[:, 0] <= _BIT_VECTOR_WORDS)
            for i in pairs[use_bit_vector]:
                sides = (
                    side.values[slice(*side.offsets[i : i + 2])]
                    for side in (left, right)
                )
                distance = _bit_vector_distance(*sides)
                distances[i] = distance if distance <= limits[i] else -1
            is_active &= ~use_bit_vector
        pairs, edits = pairs[is_active], edits + 1
        frontier = np.pad(
            frontier[is_active], ((0, 0), (2, 2)), constant_values=_OUT_OF_BAND
        )
        frontier = np.maximum(
            frontier[:, :-2], np.maximum(frontier[:, 1:-1], frontier[:, 2:]) + 1
        )
    return distances


def _bit_vector_distance(left: np.ndarray, right: np.ndarray) -> int:
    """Compute the edit distance with Myers' bit-vector algorithm (1999).

    The common prefix and suffix are trimmed first. Each DP column is stored as two bitmasks, ``vp``
    and ``vn``, of positive and negative vertical deltas; ``hp`` and ``hn`` are the horizontal ones.
    """
    for _ in range(2):
        size = min(len(left), len(right))
        prefix_len = np.append(left[:size] != right[:size], True).argmax()
        left = left[prefix_len:][::-1]
        right = right[prefix_len:][::-1]
    match_masks: dict[int, int] = {}
    for i, word in enumerate(left.tolist()):
        match_masks[word] = match_masks.get(word, 0) | 1 << i
    full_mask = (1 << len(left)) - 1
    vp, vn = full_mask, 0
    for word in right.tolist():
        xv = match_masks.get(word, 0) | vn
        diag_zero = (((xv & vp) + vp) ^ vp) | xv
        hp = (vn | ~(diag_zero | vp)) << 1 | 1
        hn = (vp & diag_zero) << 1
        vp = (hn | ~(diag_zero | hp)) & full_mask
        vn = hp & diag_zero & full_mask
    return len(right) + vp.bit_count() - vn.bit_count()


class LocalAlignment(NamedTuple):
    """The best alignment ``score`` and its word span, from ``start`` to ``end`` (exclusive)."""

    score: int
    start: int
    end: int


def smith_waterman(query: np.ndarray, passage: np.ndarray) -> LocalAlignment:
    """Find the passage span that best aligns with any span of the query, in linear memory."""
    init_row = np.arange(len(passage) + 1)
    gap_penalties = init_row * (GAP * _SCORE_UNIT)
    row, best = init_row, init_row.copy()
    for word in query:
        match_scores = np.where(
            passage == word, MATCH * _SCORE_UNIT, MISMATCH * _SCORE_UNIT
        )
        candidates = np.maximum(row + GAP * _SCORE_UNIT, init_row)
        np.maximum(candidates[1:], row[:-1] + match_scores, out=candidates[1:])
        row = np.maximum.accumulate(candidates - gap_penalties) + gap_penalties
        np.maximum(best, row, out=best)
    end = int((best // _SCORE_UNIT).argmax())
    return LocalAlignment(*divmod(int(best[end]), _SCORE_UNIT), end)
