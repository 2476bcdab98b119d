"""Per-shard search graph (Subramanya et al., "DiskANN", 2019), built in batches.

The nearest point is the one with the largest inner product. A graph is built on unit vectors and
can be searched with any vectors of norm at most 1. It is stored as an adjacency array with one row
of neighbours per point, padded with ``NO_NODE``.
"""

from dataclasses import dataclass

import numpy as np

NO_NODE = -1

# Every search starts from the first few points.
ENTRY_POINTS = 16

# Number of queries per search batch, and of nodes each query expands per step.
SEARCH_BATCH = 256
_EXPANSIONS_PER_STEP = 4
_PAIR_BATCH_SIZE = 512

# A beam entry packs the distance, node id and expanded flag into one sortable integer.
_EMPTY_ENTRY = np.int64(2**63 - 1)


@dataclass(frozen=True)
class GraphConfig:
    """Graph build parameters: maximum out-degree, beam width and pruning relaxation factor."""

    degree: int = 32
    beam: int = 64
    alpha: float = 1.2


def beam_search(
    points: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``beam_width`` nearest nodes found and all expanded nodes for each query."""
    rows = np.arange(len(queries))[:, None]
    # The extra column is a sentinel for NO_NODE, which always counts as visited.
    visited = np.zeros((len(queries), len(points) + 1), bool)
    visited[:, NO_NODE] = True
    beam = np.full((len(queries), beam_width), _EMPTY_ENTRY)
    candidates = [np.tile(np.arange(min(ENTRY_POINTS, len(points))), (len(queries), 1))]
    search_path = []
    while True:
        entries = [
            _unvisited_entries(points, queries, nodes, visited) for nodes in candidates
        ]
        beam = np.sort(np.hstack([beam, *entries]), axis=1)[:, :beam_width]
        nearest_unexpanded = np.argsort(beam & 1 == 1, axis=1, kind="stable")[
            :, :_EXPANSIONS_PER_STEP
        ]
        selected = beam[rows, nearest_unexpanded]
        expanded = np.where(selected & 1, NO_NODE, _decode_node_ids(selected))
        search_path.append(expanded)
        if (expanded == NO_NODE).all():
            return _decode_node_ids(beam), np.hstack(search_path)
        beam[rows, nearest_unexpanded] |= 1
        candidates = [
            np.where(nodes[:, None] == NO_NODE, NO_NODE, graph[nodes])
            for nodes in expanded.T
        ]


def _unvisited_entries(
    points: np.ndarray, queries: np.ndarray, nodes: np.ndarray, visited: np.ndarray
) -> np.ndarray:
    """Return beam entries for each query's unvisited candidate nodes and mark them as visited."""
    flat_indices = nodes + visited.shape[1] * np.arange(len(nodes))[:, None]
    is_new = ~visited.take(flat_indices)
    visited.put(flat_indices, True)
    query_indices = np.nonzero(is_new)[0]
    node_ids = nodes[is_new].astype(np.int64)
    distances = np.empty(len(node_ids), np.float32)
    for start in range(0, len(node_ids), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        pairs = points.take(node_ids[batch], axis=0), queries.take(
            query_indices[batch], axis=0
        )
        distances[batch] = 1 - np.einsum("ij,ij->i", *pairs)
    entries = np.full(nodes.shape, _EMPTY_ENTRY)
    entries[is_new] = (
        distances.clip(0).view(np.int32).astype(np.int64) << 32 | node_ids << 1
    )
    return entries


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return np.where(entries == _EMPTY_ENTRY, NO_NODE, (entries & (2**32 - 1)) >> 1)


def robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, config: GraphConfig
) -> np.ndarray:
    """Select each node's neighbours, nearest first, favouring diverse directions.

    A candidate is deferred if it is closer to a selected neighbour than to the node, and pruned if
    it is ``alpha`` times closer. Deferred candidates fill any remaining slots.
    """
    rows = np.arange(len(nodes))
    is_valid = (candidates != NO_NODE) & (candidates != nodes[:, None])
    distances = 1 - (points[candidates] @ points[nodes, :, None])[:, :, 0]
    order = np.argsort(np.where(is_valid, distances, np.inf), axis=1)
    order = rows[:, None], order[:, : max(is_valid.sum(axis=1).max(), 1)]
    candidates = candidates[order]
    distances = distances[order]
    is_eligible = is_valid[order]
    vectors = points[candidates]

    neighbours = np.full((len(nodes), config.degree), NO_NODE)
    min_neighbour_dist = np.full(candidates.shape, np.inf)
    for slot in range(config.degree):
        # Distances are half the squared Euclidean distance, so alpha is squared too.
        is_eligible &= min_neighbour_dist * config.alpha**2 > distances
        best = np.where(is_eligible, min_neighbour_dist <= distances, 2).argmin(axis=1)
        neighbours[:, slot] = np.where(
            is_eligible[rows, best], candidates[rows, best], NO_NODE
        )
        is_eligible[rows, best] = False
        min_neighbour_dist = np.minimum(
            min_neighbour_dist, 1 - (vectors @ vectors[rows, best, :, None])[:, :, 0]
        )
    return neighbours


def build_graph(points: np.ndarray, config: GraphConfig) -> np.ndarray:
    """Build a graph in which every point is reachable. The points should be in random order.

    Each point is inserted by searching for it, linking it to a pruned subset of the expanded nodes
    and adding reverse edges. A node is pruned again once it exceeds 1.5 times the target degree.
    """
    prune_threshold = config.degree + config.degree // 2
    graph = np.full((len(points), prune_threshold + config.degree), NO_NODE, np.int32)
    num_inserted = min(ENTRY_POINTS, len(points))
    while num_inserted < len(points):
        new_nodes = np.arange(
            num_inserted,
            min(num_inserted + min(num_inserted // 4, SEARCH_BATCH), len(points)),
        )
        _, expanded = beam_search(
            points, graph[:, :prune_threshold], points[new_nodes], config.beam
        )
        graph[new_nodes, : config.degree] = robust_prune(
            points, new_nodes, expanded, config
        )
        _add_reverse_edges(graph, new_nodes, config.degree)
        _prune_excess_edges(points, graph, prune_threshold, config)
        num_inserted += len(new_nodes)
    _prune_excess_edges(points, graph, config.degree, config)
    graph = graph[:, : config.degree + 1].copy()
    _connect_unreachable_nodes(points, graph, config.beam)
    return graph


def _add_reverse_edges(graph: np.ndarray, new_nodes: np.ndarray, degree: int) -> None:
    sources, source_slots = np.nonzero(graph[new_nodes, :degree] != NO_NODE)
    sources = new_nodes[sources]
    order = np.argsort(graph[sources, source_slots], kind="stable")
    sources, targets = sources[order], graph[sources, source_slots][order]
    rank_in_target = np.arange(len(targets)) - np.searchsorted(targets, targets)
    target_slots = (graph[targets] != NO_NODE).sum(axis=1) + rank_in_target
    in_bounds = target_slots < graph.shape[1]
    graph[targets[in_bounds], target_slots[in_bounds]] = sources[in_bounds]


def _prune_excess_edges(
    points: np.ndarray, graph: np.ndarray, max_edges: int, config: GraphConfig
) -> None:
    for nodes in batch_nodes(np.flatnonzero(graph[:, max_edges] != NO_NODE)):
        graph[nodes, : config.degree] = robust_prune(
            points, nodes, graph[nodes], config
        )
        graph[nodes, config.degree :] = NO_NODE


def _connect_unreachable_nodes(
    points: np.ndarray, graph: np.ndarray, beam_width: int
) -> None:
    """Attach unreachable nodes to their nearest reachable node, chained in the spare column."""
    reachable = np.zeros(len(points) + 1, bool)
    reachable[NO_NODE] = True
    frontier = np.arange(min(ENTRY_POINTS, len(points)))
    while len(frontier):
        reachable[frontier] = True
        frontier = np.unique(graph[frontier])
        frontier = frontier[~reachable[frontier]]
    for unreachable_nodes in batch_nodes(np.flatnonzero(~reachable)):
        nearest, _ = beam_search(
            points, graph[:, :-1], points[unreachable_nodes], beam_width
        )
        for node, parent in zip(unreachable_nodes, nearest[:, 0]):
            graph[node, -1], graph[parent, -1] = graph[parent, -1], node
    graph[(graph[:, :-1] == graph[:, -1:]).any(axis=1), -1] = NO_NODE


def batch_nodes(nodes: np.ndarray) -> list[np.ndarray]:
    """Split the nodes into batches of at most ``SEARCH_BATCH`` for searching or pruning."""
    return [
        nodes[start : start + SEARCH_BATCH]
        for start in range(0, len(nodes), SEARCH_BATCH)
    ]
