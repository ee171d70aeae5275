"""Build and range-search a robust-pruned, single-layer proximity graph over one shard of unit vectors.

A graph is an adjacency array with one row of neighbour indices per node, padded with the node's own index.
"""

import numpy as np

from tallyhouse.llm.arrays import concat_ranges, get_run_offsets

# A candidate is pruned if it is closer to a selected neighbour than to the node by at least this factor.
_ALPHA = 1.2


def build_graph(cosines: np.ndarray, degree: int) -> tuple[np.ndarray, np.ndarray]:
    """Build (sources, targets) from a shard's cosines: up to ``degree`` edges per node, plus a path through all nodes.

    Candidates are a node's nearest neighbours and some random nodes. After pruning, reverse edges are added and pruned
    again. Pruning alone can leave a node with no incoming edges. The path visits nearby nodes consecutively, so it
    connects both the whole shard and each dense cluster internally.
    """
    nodes = np.arange(len(cosines))
    distances = np.maximum(2 - 2 * cosines, 0)
    n_nearest = min(2 * degree, len(nodes))
    nearest = np.argpartition(distances, n_nearest - 1, axis=1)[:, :n_nearest]
    random_nodes = np.random.default_rng(len(nodes)).integers(
        len(nodes), size=(len(nodes), degree // 2)
    )
    forward = robust_prune(distances, np.hstack([nearest, random_nodes]), degree)

    sources = np.repeat(nodes, forward.shape[1])
    targets = forward.ravel()
    by_distance = np.argsort(distances[sources, targets], kind="stable")
    backward = edges_to_adjacency(
        targets[by_distance], sources[by_distance], len(nodes)
    )[:, : 2 * degree]
    graph = robust_prune(distances, np.hstack([forward, backward]), degree)
    path = _compute_prim_order(distances)
    sources = np.concatenate([np.repeat(nodes, graph.shape[1]), path[:-1], path[1:]])
    targets = np.concatenate([graph.ravel(), path[1:], path[:-1]])
    return np.divmod(
        np.unique((sources * len(nodes) + targets)[sources != targets]), len(nodes)
    )


def robust_prune(
    sq_distances: np.ndarray, candidates: np.ndarray, degree: int
) -> np.ndarray:
    """Repeatedly select the nearest candidate and prune those it occludes, vectorized over all nodes."""
    nodes = np.arange(len(candidates))
    remaining = np.where(
        candidates == nodes[:, None], np.inf, sq_distances[nodes[:, None], candidates]
    )
    graph = np.repeat(nodes[:, None], degree, axis=1)
    for slot in range(degree):
        nearest = remaining.argmin(axis=1)
        graph[:, slot] = np.where(
            np.isfinite(remaining[nodes, nearest]), candidates[nodes, nearest], nodes
        )
        selected = graph[:, slot, None]
        remaining[
            (_ALPHA**2 * sq_distances[selected, candidates] <= remaining)
            | (candidates == selected)
        ] = np.inf
    return graph


def edges_to_adjacency(
    sources: np.ndarray, targets: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Convert an edge list to an adjacency array, preserving each node's edge order and dropping self-loops."""
    order = np.argsort(sources, kind="stable")
    order = order[sources[order] != targets[order]]
    degrees = np.diff(get_run_offsets(sources[order]))
    graph = np.repeat(np.arange(n_nodes)[:, None], degrees.max(initial=1), axis=1)
    graph[sources[order], concat_ranges(np.zeros_like(degrees), degrees)] = targets[
        order
    ]
    return graph


def find_medoids(vectors: np.ndarray, count: int) -> np.ndarray:
    """Return the most central node of each of up to ``count`` clusters, seeded at evenly spaced node indices."""
    seeds = vectors[:: -(-len(vectors) // count)]
    in_cluster = (vectors @ seeds.T).argmax(axis=1) == np.arange(len(seeds))[:, None]
    centrality = in_cluster.astype(vectors.dtype) @ vectors @ vectors.T
    return np.unique(np.where(in_cluster, centrality, -np.inf).argmax(axis=1))


def range_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    min_cosine: float,
    beam_width: int,
) -> np.ndarray:
    """Return a boolean queries-by-nodes matrix of the nodes found within range of each query.

    Each query runs a greedy beam search from its ``entry_points`` until its ``beam_width`` best nodes are all expanded.
    Every node found within range is then expanded too, until there are no new matches.
    """
    rows = np.arange(len(queries))[:, None]
    cosines = np.full((len(queries), len(vectors)), -np.inf, np.float32)

    def visit(query_idx: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Compute and record cosines for unvisited (query, node) pairs. Return -inf for those already visited."""
        row, column = np.nonzero(np.isinf(cosines[query_idx[:, None], nodes]))
        new_scores = np.full(nodes.shape, -np.inf, np.float32)
        new_scores[row, column] = np.einsum(
            "ij,ij->i", queries[query_idx[row]], vectors[nodes[row, column]]
        )
        cosines[query_idx[row], nodes[row, column]] = new_scores[row, column]
        return new_scores

    active, beam = rows.ravel(), entry_points
    scores = visit(active, beam)
    unexpanded = np.isfinite(scores)
    while len(active):
        row_idx = rows[: len(active)]
        best_idx = np.where(unexpanded, scores, -np.inf).argmax(axis=1)[:, None]
        unexpanded[row_idx, best_idx] = False
        neighbours = graph[beam[row_idx, best_idx].ravel()]
        new_scores = visit(active, neighbours)
        merged = (
            np.hstack([beam, neighbours]),
            np.hstack([scores, new_scores]),
            np.hstack([unexpanded, new_scores > -np.inf]),
        )
        top_k = np.argsort(-merged[1], axis=1)[:, :beam_width]
        unfinished = np.flatnonzero(merged[2][row_idx, top_k].any(axis=1))
        active, (beam, scores, unexpanded) = active[unfinished], (
            arr[unfinished[:, None], top_k[unfinished]] for arr in merged
        )

    return _expand_range(
        vectors, graph, queries, cosines >= min_cosine, np.isinf(cosines), min_cosine
    )


def _expand_range(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    matches: np.ndarray,
    unvisited: np.ndarray,
    min_cosine: float,
) -> np.ndarray:
    """Extend ``matches`` breadth-first within range. Each node propagates a bitset of the queries that reached it."""
    sources, slots = np.nonzero(graph != np.arange(len(graph))[:, None])
    by_target = np.argsort(graph[sources, slots])
    sources, targets = sources[by_target], graph[sources, slots][by_target]
    run_starts = get_run_offsets(targets)[:-1]
    active = np.arange(len(queries))
    frontier = matches
    while len(active) and len(targets):
        query_bits = np.bitwise_or.reduceat(
            np.packbits(frontier.T, axis=1)[sources], run_starts
        )
        reached = np.zeros(frontier.shape, bool)
        reached[:, targets[run_starts]] = np.unpackbits(
            query_bits, axis=1, count=len(active)
        ).T
        reached &= unvisited[active]
        unfinished = reached.any(axis=1)
        nodes = np.flatnonzero(reached.any(axis=0))
        active = active[unfinished]
        frontier = reached[unfinished]
        unvisited[active] &= ~frontier
        frontier[:, nodes] &= queries[active] @ vectors[nodes].T >= min_cosine
        matches[active] |= frontier
    return matches


def _compute_prim_order(distances: np.ndarray) -> np.ndarray:
    """Return the order in which Prim's algorithm adds the nodes to a minimum spanning tree."""
    dist_to_tree = distances[0].copy()
    visited_penalty = np.zeros(len(distances), np.float32)
    order = []
    for _ in range(len(distances)):
        order.append((dist_to_tree + visited_penalty).argmin())
        visited_penalty[order[-1]] = np.inf
        np.minimum(dist_to_tree, distances[order[-1]], out=dist_to_tree)
    return np.array(order)
