"""Test graph-based approximate nearest neighbour search against brute force."""

import math

import numpy as np
import pytest

from tests.compare import assert_same_rows, rows_of
from tests.llm.conftest import with_conflicting_columns
from worklens.llm.neighbours import build_index, measure_recall, search
from worklens.llm.pruned_graph import (
    NO_NODE,
    GraphConfig,
    beam_search,
    build_graph,
    robust_prune,
)
from worklens.llm.queries import nearest_neighbours, read


@pytest.fixture(scope="module")
def embeddings(table):
    return lambda rows: with_conflicting_columns(
        table("vec_id long, embedding array<double>", rows)
    )


def validate_and_compute_recall(
    results: list[tuple], vectors: np.ndarray, k: int
) -> float:
    """Assert that scores are exact and ranks are ordered, then return recall@k."""
    hits = 0
    for query_id in range(0, len(vectors), 20):
        neighbours = sorted(row[1:] for row in results if row[0] == query_id)
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        assert [rank for rank, _, _ in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(neighbours, key=lambda row: (-row[2], row[1]))
        assert all(
            math.isclose(score, scores[vec_id], rel_tol=1e-12)
            for _, vec_id, score in neighbours
        )
        hits += len(
            {vec_id for _, vec_id, _ in neighbours}
            & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / len(results)


def test_pruning_prefers_diverse_neighbours_over_closer_redundant_ones():
    angles = np.array([0, 0.1, 0.2, -0.5, 1.5])
    points = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    node = np.array([0])
    candidates = np.array([[4, 3, NO_NODE, 2, 1, 0]])
    strict, relaxed = (GraphConfig(degree=3, alpha=alpha) for alpha in (1.0, 1.2))
    assert robust_prune(points, node, candidates, strict).tolist() == [[1, 3, NO_NODE]]
    assert robust_prune(points, node, candidates, relaxed).tolist() == [[1, 3, 4]]


def test_all_nodes_are_reachable_in_sparse_graph():
    points = np.random.default_rng(1).normal(size=(400, 16))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    graph = build_graph(points, GraphConfig(degree=2, beam=8))
    assert graph.shape == (400, 3)
    assert sorted(beam_search(points, graph, points[:1], 400)[0][0]) == list(range(400))


@pytest.mark.parametrize("kind", ["uneven lengths", "a dense cluster"])
def test_recall_across_multiple_shards_and_blocks(embeddings, kind):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 32))
    if kind == "uneven lengths":
        vectors *= rng.lognormal(sigma=0.7, size=(3000, 1))
    else:
        vectors[::3] = vectors[0] + 0.001 * vectors[::3]
    embeddings_df = embeddings(list(enumerate(vectors.tolist())))
    index_df = build_index(embeddings_df, shard_rows=1000)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    assert index_df.count() == 3000 and index_df.select("shard").distinct().count() == 3
    results_df = search(index_df, queries_df, 10, block_queries=60)
    recall = validate_and_compute_recall(rows_of(results_df), vectors, 10)
    assert recall >= 0.95
    assert measure_recall(index_df, queries_df, results_df, 10) == pytest.approx(recall)


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(embeddings):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, 100),
        (None, [9.0, 9.0]),
        (50, [1.0]),
        (51, [-2.0]),
        (51, [-2.0]),
    ]
    rows += [(vec_id, [1.0, 2.0]) for vec_id in range(40, 0, -1)] + [(60, [0.0, 3.0])]
    index_df = build_index(embeddings(rows), shard_rows=15)
    queries_df = embeddings(rows).filter(
        "vec_id IN (2, 50) OR vec_id >= 100 OR vec_id IS NULL"
    )
    expected = [(2, 1, 60, 6.0), (2, 2, 1, 5.0), (2, 3, 3, 5.0), (50, 1, 51, -2.0)]
    assert_same_rows(search(index_df, queries_df, 3), expected)
    assert search(index_df, embeddings([]), 3).count() == 0
    assert search(build_index(embeddings([])), queries_df, 3).count() == 0


def test_query_meets_recall_target(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    rows = sorted(
        rows_of(read(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    )
    vectors = np.array([vector for _, vector in rows])
    assert (
        validate_and_compute_recall(
            rows_of(nearest_neighbours(spark, data_dir)), vectors, 20
        )
        >= 0.95
    )
