"""Approximate maximum inner product search using one pruned graph per shard.

Vectors are hash-partitioned into fixed-size shards, so even dense clusters are spread evenly. The
index is an ordinary table that can be saved and reused. Each query block is searched against every
shard, and only the top results are shuffled.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worklens.llm.arrays import Lists, lists_from_arrow, sizes_to_offsets, concat_ranges
from worklens.llm.frames import materialise_with_metrics, repartition_by_key
from worklens.llm.pruned_graph import (
    ENTRY_POINTS,
    NO_NODE,
    GraphConfig,
    beam_search,
    build_graph,
    batch_nodes,
)
from worklens.operators.joins import join_lookup
from worklens.sources.scratch import materialise

SHARD_ROWS = 8192
QUERIES_PER_BLOCK = 2**15
SEARCH_BEAM_WIDTH = 96

# Takes a shard's points, its graph and a query batch, and returns a row of candidates per query.
_CandidateGenerator = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

_SEARCH_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "query": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


def build_index(
    embeddings: DataFrame,
    config: GraphConfig = GraphConfig(),
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Build and materialise an index of all ``vec_id`` and ``embedding`` rows, without sampling.

    The index has one row per ``dimensions``, ``shard`` and ``node``, holding the ``vector``, the
    ``vec_ids`` that share it, and its ``neighbours``. Rows are skipped if the id is null, or if the
    vector is null, empty, zero or contains a null or non-finite value. Rows are deduplicated,
    vectors are compared only with those of the same dimension, and other columns are ignored.
    """
    vectors = materialise(_filter_valid_embeddings(embeddings))
    num_shards = F.ceil(F.count("*") / shard_rows).alias("shards")
    shard_counts = materialise(vectors.groupBy("dimensions").agg(num_shards))
    sharded = join_lookup(vectors, shard_counts, ["dimensions"])
    sharded = sharded.withColumn("shard", F.pmod("draw", "shards"))
    return materialise(
        repartition_by_key(sharded, "dimensions", "shard")
        .groupBy("dimensions", "shard")
        .applyInArrow(
            lambda rows: _build_shard(rows, config),
            "dimensions int, shard long, node long, vector array<double>, vec_ids array<long>, "
            "neighbours array<int>",
        )
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam_width: int = SEARCH_BEAM_WIDTH,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return the approximate top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Queries use the input format of ``build_index`` and never match their own id. The score is the
    double-precision inner product of the original vectors, and ties go to the lower id. Fewer rows
    are returned if there are too few candidates, and none if the index is empty.
    """

    def generate_candidates(
        points: np.ndarray, graph: np.ndarray, query_vectors: np.ndarray
    ) -> np.ndarray:
        return beam_search(points, graph, query_vectors, max(beam_width, 2 * k))[0]

    return _search_top_k(index, queries, k, block_queries, generate_candidates)


def measure_recall(
    index: DataFrame, queries: DataFrame, results: DataFrame, k: int
) -> float:
    """Compute the recall@k of ``results`` against a brute-force search."""

    def generate_candidates(
        points: np.ndarray, _: np.ndarray, query_vectors: np.ndarray
    ) -> np.ndarray:
        num_candidates = min(4 * k, len(points))
        return np.argpartition(-query_vectors @ points.T, num_candidates - 1, axis=1)[
            :, :num_candidates
        ]

    ground_truth = _search_top_k(
        index, queries, k, QUERIES_PER_BLOCK, generate_candidates
    )
    hits = results.select("query_id", "vec_id", F.lit(1).alias("hit")).distinct()
    recall = ground_truth.join(hits, ["query_id", "vec_id"], "left").agg(
        F.avg(F.zeroifnull("hit"))
    )
    return recall.fillna(1.0).first()[0]


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    # Spark orders NaN above infinity, and a null element makes the predicate null.
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    is_nonzero = F.exists("vector", lambda x: x != 0)
    rows = rows.filter(F.isnotnull("vec_id") & is_finite & is_nonzero).distinct()
    return rows.selectExpr(
        "*", "size(vector) AS dimensions", "xxhash64(vec_id, vector) AS draw"
    )


def _search_top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    block_queries: int,
    generate_candidates: _CandidateGenerator,
) -> DataFrame:
    queries, metrics = materialise_with_metrics(
        _filter_valid_embeddings(queries), rows=F.count("*")
    )
    num_blocks = max(math.ceil(metrics.rows / block_queries), 1)
    shards = materialise(index.filter("node = 0").select("dimensions", "shard"))
    shard_queries = join_lookup(queries, shards, ["dimensions"])
    shard_queries = shard_queries.withColumn(
        "block", F.pmod("draw", F.lit(num_blocks)).cast("int")
    )
    index_replicas = index.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )

    group_keys = ("dimensions", "shard", "block")
    index_replicas, shard_queries = (
        repartition_by_key(df, *group_keys).groupBy(*group_keys)
        for df in (index_replicas, shard_queries)
    )
    shard_results = index_replicas.cogroup(shard_queries).applyInArrow(
        lambda nodes, query_block: _search_shard(
            nodes, query_block, k, generate_candidates
        ),
        "query_id long, query long, vec_id long, score double",
    )
    rank_window = Window.partitionBy("query_id", "query").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked = shard_results.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _to_matrix(rows: pa.Table) -> np.ndarray:
    return lists_from_arrow(rows["vector"]).values.reshape(len(rows), -1)


def _scale_to_unit_ball(vectors: np.ndarray) -> np.ndarray:
    """Scale the vectors so that the largest L2 norm is 1."""
    vectors = vectors / np.abs(vectors).max()
    return vectors / np.linalg.norm(vectors, axis=1).max()


def _project_to_sphere(vectors: np.ndarray) -> np.ndarray:
    """Project the vectors stereographically onto a sphere. The added coordinate grows with norm.

    This Möbius transformation brings high-norm vectors together, so a graph of the projected points
    guides a search to the largest inner products (Zhou et al., 2019). Vectors of equal norm keep
    their angles.
    """
    vectors = _scale_to_unit_ball(vectors)
    vectors = vectors / (np.median(np.linalg.norm(vectors, axis=1)) or 1)
    squared_norms = (vectors * vectors).sum(axis=1, keepdims=True)
    return np.hstack([2 * vectors, squared_norms - 1]) / (squared_norms + 1)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build_shard(rows: pa.Table, config: GraphConfig) -> pa.Table:
    """Build one shard's graph, with one node per distinct vector.

    The highest-norm vectors come first, as entry points, since they are most often the top results.
    """
    vectors, vector_indices = np.unique(_to_matrix(rows), axis=0, return_inverse=True)
    points = _project_to_sphere(vectors)
    sort_keys = np.random.default_rng(0).random(len(points))
    sort_keys[np.argsort(-points[:, -1], kind="stable")[: ENTRY_POINTS // 2]] -= 1
    order = np.argsort(sort_keys)
    graph = build_graph(points[order], config)

    ids = rows["vec_id"].to_numpy()
    row_to_node = np.argsort(order)[vector_indices.ravel()]
    list_columns = {
        "vector": Lists(
            vectors[order].ravel(), np.arange(len(order) + 1) * vectors.shape[1]
        ),
        "vec_ids": Lists(
            ids[np.lexsort((ids, row_to_node))],
            sizes_to_offsets(np.bincount(row_to_node)),
        ),
        "neighbours": Lists(
            graph[graph != NO_NODE], sizes_to_offsets((graph != NO_NODE).sum(axis=1))
        ),
    }
    columns = {name: rows[name][: len(order)] for name in ("dimensions", "shard")}
    columns["node"] = np.arange(len(order))
    return pa.table(
        columns | {name: values.to_arrow() for name, values in list_columns.items()}
    )


def _search_shard(
    nodes: pa.Table, queries: pa.Table, k: int, generate_candidates: _CandidateGenerator
) -> pa.Table:
    """Rerank the candidate nodes by exact score and return the top ``k`` ids per query."""
    if not len(queries):
        return _SEARCH_RESULT_SCHEMA.empty_table()
    nodes = nodes.sort_by("node")
    vectors = _to_matrix(nodes)
    ids = lists_from_arrow(nodes["vec_ids"])
    edges = lists_from_arrow(nodes["neighbours"])
    points = _scale_to_unit_ball(vectors)
    id_counts = np.minimum(ids.sizes, k + 1)
    graph = np.full((len(nodes), edges.sizes.max()), NO_NODE, np.int32)
    graph[np.arange(graph.shape[1]) < edges.sizes[:, None]] = edges.values

    query_vectors, results = _to_matrix(queries), []
    query_ids = queries["vec_id"].to_numpy()
    query_hashes = queries["draw"].to_numpy()
    for batch in batch_nodes(np.arange(len(queries))):
        candidates = generate_candidates(
            points, graph, _l2_normalise(query_vectors[batch])
        )
        query = batch[np.nonzero(candidates != NO_NODE)[0]]
        node = candidates[candidates != NO_NODE]
        score = np.repeat(
            (query_vectors[query] * vectors[node]).sum(axis=1), id_counts[node]
        )
        query = np.repeat(query, id_counts[node])
        vec_id = ids.values[concat_ranges(ids.offsets[node], id_counts[node])]

        ranked = np.lexsort((vec_id, -score, query))
        ranked = ranked[vec_id[ranked] != query_ids[query[ranked]]]
        ranked = ranked[
            np.arange(len(ranked)) - np.searchsorted(query[ranked], query[ranked]) < k
        ]
        columns = [
            query_ids[query[ranked]],
            query_hashes[query[ranked]],
            vec_id[ranked],
            score[ranked],
        ]
        results.append(pa.record_batch(columns, schema=_SEARCH_RESULT_SCHEMA))
    return pa.Table.from_batches(results)
