"""Tests for grouping similar terms, checked against a brute-force all-pairs comparison."""

import random

import numpy as np
import pyarrow.compute as pc
import pytest

from tests.compare import assert_same_rows, rows_of
from worklens.operators.components import connected_components
from worklens.operators.similarity_links import (
    compute_tile_similarities,
    assign_tiles,
    build_similarity_edges,
)
from worklens.operators.variants import group_variants
from worklens.operators.word_model import WordModel


def find_components_reference(edges):
    components = {}
    for src, dst in edges:
        if components.get(src) is None or components[src] is not components.get(dst):
            merged = components.get(src, frozenset([src])) | components.get(
                dst, frozenset([dst])
            )
            components.update(dict.fromkeys(merged, merged))
    return {component for component in components.values() if len(component) > 1}


def test_connected_components_labels_chains_stars_and_cycles_by_min_node(
    either_route, table
):
    chain = random.Random(3).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (50, 50),
    ]
    edges += [(60, 61), (61, 60), (60, 61)]
    components = find_components_reference(edges)
    expected = [
        (node, min(nodes)) for nodes in components for node in nodes - {min(nodes)}
    ]
    assert_same_rows(connected_components(table("one int, other int", edges)), expected)


@pytest.mark.parametrize(
    "dimensions, spread, tile_size",
    [(3, 0.2, 16), (6, 0.5, 16), (24, 0.3, 16), (24, 0.3, 999)],
)
def test_similarity_edges_give_same_components_as_all_pairs(
    table, dimensions, spread, tile_size
):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, dimensions))
    # Skew the data so that about a third of the points cluster around the first centre.
    points = centres[np.maximum(rng.integers(-20, 40, 400), 0)]
    points = points + rng.normal(scale=spread, size=points.shape)
    normalised = points / np.linalg.norm(points, axis=1, keepdims=True)
    pairs = [
        (str(src), str(dst))
        for src, dst in np.argwhere(normalised @ normalised.T >= 0.93)
    ]

    rows = [(str(index), vector) for index, vector in enumerate(points.tolist())]
    edges_df = build_similarity_edges(
        table("node string, vector array<double>", rows), 0.93, tile_size
    )
    assert find_components_reference(rows_of(edges_df)) == find_components_reference(
        pairs
    )


@pytest.mark.parametrize("tile_size", [100, 10_000])
def test_each_pair_is_compared_once_across_partitions(spark, tile_size):
    points_df = spark.range(900).selectExpr(
        "string(id) AS node", "array(sin(id), cos(id)) AS vector"
    )
    tiles = (
        assign_tiles(points_df, tile_size)
        .selectExpr("*", "spark_partition_id() AS task")
        .toArrow()
    )
    comparison_count = 0
    for partition_id in tiles["task"].unique():
        tile = tiles.filter(pc.field("task") == partition_id)
        assert len(tile["tile"].unique()) == 1
        comparison_count += sum(
            cosines.size for _, _, cosines in compute_tile_similarities(tile)
        )
    assert len(tiles["task"].unique()) >= max(spark.sparkContext.defaultParallelism, 3)
    assert comparison_count == 900 * 899 // 2


def test_most_frequent_variant_is_the_canonical_term(either_route, table):
    # Terms 20 degrees apart share an edge; the ends of the chain are only connected transitively.
    angles = {"sql": 0, "database": 20, "warehouse": 40, "tea": 120, "the": 200}
    vectors = [
        (w, [np.cos(np.radians(a)), np.sin(np.radians(a))]) for w, a in angles.items()
    ]
    model = WordModel(
        table("word string, vector array<float>", [*vectors, ("nil", [0, 0])])
    )
    counts = {
        "sql": 5,
        "the\nSQL": 9,
        "database": 9,
        "warehouse": 6,
        "tea": 7,
        "nil": 8,
        "the": 5,
    }
    vocabulary_df = table("noun_chunk string, global_count long", list(counts.items()))
    assert_same_rows(
        group_variants(vocabulary_df, model, ["the"]),
        [
            *(
                (term, "database", 4)
                for term in ("sql", "the\nSQL", "database", "warehouse")
            ),
            *((term, term, 1) for term in ("tea", "nil", "the")),
        ],
    )
