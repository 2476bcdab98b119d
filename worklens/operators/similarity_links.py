"""Exact linking of vectors by cosine similarity threshold, without emitting all pairs.

With dozens of dimensions no exact index saves comparisons, so each pair is compared once by matrix
multiplication. Vectors are hash-partitioned into blocks, and each pair of blocks forms a *tile*.
A tile emits only the edges needed to preserve its connected components: fewer than one per vector.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.operators.components import find_local_components

# Each vector is shuffled once per block, so blocks are large and are processed in row batches.
TILE_SIZE = 16_384
_ROWS_PER_BATCH = 64
_MAX_TASKS = 2**16


def build_similarity_edges(
    points: DataFrame, min_cosine: float, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Build edges spanning the connected components of all pairs with cosine >= ``min_cosine``.

    ``points`` must be materialised, with a unique string ``node`` and a non-zero ``vector``.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError(
            f"The minimum cosine must be above 0 and at most 1, not {min_cosine}"
        )
    tiles = assign_tiles(points, tile_size).groupBy("tile")
    return tiles.applyInArrow(
        lambda tile: _build_tile_edges(tile, min_cosine), "node string, other string"
    )


def assign_tiles(points: DataFrame, tile_size: int) -> DataFrame:
    """Replicate each point to every ``tile`` that pairs its ``block`` with a ``partner`` block.

    Blocks have about ``tile_size`` points, or fewer if needed to use all cores.
    """
    num_cores = points.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        math.ceil(points.count() / tile_size), math.ceil(math.sqrt(2 * num_cores))
    )
    low = F.least("block", "partner")
    high = F.greatest("block", "partner")
    return (
        points.withColumn("block", F.pmod(F.xxhash64("node"), F.lit(num_blocks)))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
        .withColumn("tile", (high * (high + 1) / 2 + low).cast("int"))
        .repartitionById(min(num_blocks * (num_blocks + 1) // 2, _MAX_TASKS), "tile")
    )


def compute_tile_similarities(
    tile: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield a tile's pairwise cosines as same-shape arrays of left index, right index and cosine."""
    vectors = (
        tile["vector"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    block_diff = tile["block"].to_numpy() - tile["partner"].to_numpy()
    row_indices = np.flatnonzero(block_diff <= 0)
    col_indices = np.flatnonzero(block_diff >= 0)
    col_vectors = vectors[col_indices]
    for start in range(0, len(row_indices), _ROWS_PER_BATCH):
        batch = row_indices[start : start + _ROWS_PER_BATCH]
        if not block_diff.any():
            # A diagonal tile pairs a block with itself, so compare each row only with later rows.
            left, right = (batch[index] for index in np.triu_indices(len(batch), 1))
            yield left, right, np.einsum("ij,ij->i", vectors[left], vectors[right])
            col_indices = col_indices[len(batch) :]
            col_vectors = col_vectors[len(batch) :]
        yield tuple(
            np.broadcast_arrays(
                batch[:, None], col_indices, vectors[batch] @ col_vectors.T
            )
        )


def _build_tile_edges(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Link each node to the smallest node in its connected component within the tile."""
    tile = tile.sort_by("node")
    roots = np.arange(len(tile))
    for left, right, cosines in compute_tile_similarities(tile):
        matches = np.nonzero(cosines >= min_cosine)
        roots = find_local_components(
            len(tile), roots[left[matches]], roots[right[matches]]
        )[roots]
    non_roots = np.flatnonzero(roots != np.arange(len(tile)))
    return pa.table(
        {
            "node": tile["node"].take(non_roots),
            "other": tile["node"].take(roots[non_roots]),
        }
    )
