"""Order MinHash (Marçais et al., "Locality-sensitive hashing for the edit distance", 2019).

Each table selects a text's lowest-ranked shingles under its own hash function and combines them
*in text order* into a bucket key. Shingles are tagged with their occurrence index, so texts share a
bucket only if the selected shingles match in value, occurrence and order.
"""

import numpy as np

from worklens.llm.arrays import (
    HASH_MULTIPLIER,
    Lists,
    mix_hashes,
    sizes_to_offsets,
    concat_ranges,
    is_run_start,
)
from worklens.llm.words import hash_ngrams

_POSITION_MASK = np.uint64(2**32 - 1)


def hash_shingles(words: Lists, shingle_size: int) -> Lists:
    """Hash each text's shingles in order, including the occurrence index to make repeats distinct.

    A text shorter than ``shingle_size`` yields one shingle, and a text without words yields none.
    """
    sizes = np.where(words.sizes > 0, np.maximum(words.sizes, shingle_size), 0)
    padded = Lists(np.zeros(sizes.sum(), np.uint64), sizes_to_offsets(sizes))
    padded.values[concat_ranges(padded.offsets[:-1], words.sizes)] = words.values
    shingles = hash_ngrams(padded, shingle_size)

    order = np.argsort(shingles.values, kind="stable")
    is_first = is_run_start(shingles.values[order]) | is_run_start(
        shingles.owners()[order]
    )
    positions = np.arange(len(order), dtype=np.uint64)
    occurrence = np.empty_like(positions)
    occurrence[order] = positions - np.maximum.accumulate(positions * is_first)
    return Lists(mix_hashes(shingles.values + occurrence), shingles.offsets)


def compute_lsh_buckets(shingles: Lists, tables: int, picks: int) -> Lists:
    """Return each text's bucket key in every LSH table. Texts without shingles get no buckets."""
    has_shingles = shingles.sizes > 0
    starts = shingles.offsets[:-1][has_shingles]
    positions = np.arange(len(shingles.values), dtype=np.uint64)
    multipliers = mix_hashes(np.arange(1, tables + 1, dtype=np.uint64)) | np.uint64(1)

    buckets = np.tile(multipliers, (len(starts), 1))
    min_positions = np.empty((picks, len(starts), tables), np.int64)
    ranks = np.empty_like(positions)
    for table, multiplier in enumerate(multipliers):
        # Pack the position into the low bits so that the minimum rank also gives the argmin.
        np.multiply(shingles.values, multiplier, out=ranks)
        ranks &= ~_POSITION_MASK
        ranks |= positions
        for selected in min_positions[:, :, table]:
            selected[:] = np.minimum.reduceat(ranks, starts) & _POSITION_MASK
            ranks[selected] |= ~_POSITION_MASK
    for selected in np.sort(min_positions, axis=0):
        buckets = mix_hashes(buckets * HASH_MULTIPLIER + shingles.values[selected])
    return Lists(buckets.ravel(), sizes_to_offsets(has_shingles * tables))
