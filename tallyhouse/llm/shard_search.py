"""Per-shard tasks for the proximity graph: build adjacency lists, or search for links and verify them.

Shards overlap, so several may find the same link. Most links are emitted individually and count if any shard finds
them. Links between two dense (``crowded``) nodes are too numerous for that, so they are only counted, in the highest
cell the nodes share. Links between two shards of the same core are known without a search and are never emitted.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import list_array, chunk_row_indices
from tallyhouse.llm.components import build_star_edges
from tallyhouse.llm.proximity_graph import (
    edges_to_adjacency,
    build_graph,
    find_medoids,
    range_search,
)
from tallyhouse.llm.vector_cells import to_unit_vectors

PLACEMENT_COLUMNS = ("cell", "part", "parts", "core_parts")
ADJACENCY_SCHEMA = """node long, cell long, part long, parts long, core_parts long, neighbours array<long>, near array<long>,
    crowded boolean"""
# Each row is a node's link count, a connectivity-only edge, or a ``single`` link with a count increment per endpoint.
SEARCH_RESULT_SCHEMA = (
    "node long, n_links long, parent long, parent_links long, single boolean"
)
# The search expands nodes up to this far below the threshold, which also absorbs float32 rounding error.
SEARCH_SLACK = 0.03
DENSE_NODE_LINKS = 32
_MEDOIDS, _MEDOID_STARTS = 32, 2


def build_adjacency(shard: pa.Table, threshold: float, degree: int) -> pa.Table:
    """Return each node's ``neighbours``, the subset ``near`` enough to expand in a search, and a ``crowded`` flag."""
    ids = shard["node"].to_numpy()
    vectors = to_unit_vectors(shard["vector"]).astype(np.float32)
    similarities = vectors @ vectors.T
    sources, targets = build_graph(similarities, degree)

    def to_adjacency_lists(edge_filter: np.ndarray | slice) -> pa.ListArray:
        return list_array(
            ids[targets[edge_filter]],
            sources[edge_filter].searchsorted(np.arange(len(ids) + 1)),
        )

    # A node near a core may have many links even if none of them are in its own shard.
    is_dense = ((similarities >= threshold).sum(axis=1) > DENSE_NODE_LINKS) | (
        shard["core_parts"].to_numpy() > 0
    )
    return (
        shard.select(["node", *PLACEMENT_COLUMNS])
        .append_column("neighbours", to_adjacency_lists(slice(None)))
        .append_column(
            "near",
            to_adjacency_lists(
                similarities[sources, targets] >= threshold - SEARCH_SLACK
            ),
        )
        .append_column("crowded", pa.array(is_dense))
    )


def search_tile(
    tile: pa.Table,
    cell: int,
    parts: tuple[int, int],
    threshold: float,
    beam: int | None,
) -> pa.Table:
    """Return ``SEARCH_RESULT_SCHEMA`` rows for two parts of a cell, or one part and its halo (rows with a null part).

    Each member queries the other side's graph, and a link counts if it is found in either direction. Without a beam,
    the search is exhaustive.
    """
    first = tile.filter(pc.equal(tile["part"], parts[0]))
    if parts[0] == parts[1]:
        second = pa.concat_tables([first, tile.filter(tile["part"].is_null())])
        link_mask = _find_verified_matches(
            first, second, np.arange(len(first))[:, None], threshold, beam
        )
        member_links = link_mask[:, : len(first)]
        member_links[:] = np.triu(member_links | member_links.T, 1)
    else:
        second = tile.filter(pc.equal(tile["part"], parts[1]))
        if not len(first) or not len(second):
            return _build_result_rows(np.zeros(0, np.int64))
        link_mask = (
            _find_verified_matches(first, second, None, threshold, beam)
            | _find_verified_matches(second, first, None, threshold, beam).T
        )
    return _build_link_results(first, second, link_mask, cell)


def _find_verified_matches(
    queries: pa.Table,
    targets: pa.Table,
    self_indices: np.ndarray | None,
    threshold: float,
    beam: int | None,
) -> np.ndarray:
    """Return a mask of cosine-verified query-target matches, searching from each query's nearest medoids and itself."""
    neighbours = targets["neighbours"].combine_chunks()
    neighbour_indices = (
        pc.index_in(neighbours.flatten(), targets["node"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    edges = np.sort(
        (
            neighbours.value_parent_indices().to_numpy() * len(targets)
            + neighbour_indices
        )[neighbour_indices >= 0]
    )
    graph = edges_to_adjacency(*np.divmod(edges, len(targets)), len(targets))
    target_vectors = to_unit_vectors(targets["vector"])
    query_vectors = to_unit_vectors(queries["vector"])
    targets_f32 = target_vectors.astype(np.float32)
    link_mask = np.ones((len(query_vectors), len(target_vectors)), bool)
    medoids = find_medoids(targets_f32, _MEDOIDS)
    for rows in chunk_row_indices(len(query_vectors), len(target_vectors)):
        if beam:
            queries_f32 = query_vectors[rows].astype(np.float32)
            entry_points = medoids[
                np.argsort(-queries_f32 @ targets_f32[medoids].T, axis=1)[
                    :, :_MEDOID_STARTS
                ]
            ]
            entry_points = (
                entry_points
                if self_indices is None
                else np.hstack([entry_points, self_indices[rows]])
            )
            link_mask[rows] = range_search(
                targets_f32,
                graph,
                queries_f32,
                entry_points,
                threshold - SEARCH_SLACK,
                beam,
            )
        if self_indices is not None:
            link_mask[rows, self_indices[rows, 0]] = False
        rows = rows[link_mask[rows].any(axis=1)]
        columns = np.flatnonzero(link_mask[rows].any(axis=0))
        link_mask[np.ix_(rows, columns)] &= (
            query_vectors[rows] @ target_vectors[columns].T >= threshold
        )
    return link_mask


def _build_link_results(
    first: pa.Table, second: pa.Table, link_mask: np.ndarray, cell: int
) -> pa.Table:
    left_ids = first["node"].to_numpy()
    right_ids = second["node"].to_numpy()
    left_copies = first["copies"].to_numpy()
    right_copies = second["copies"].to_numpy()
    dense_rows, dense_cols = (
        np.flatnonzero(side["crowded"].to_numpy()) for side in (first, second)
    )
    shares_cell, shares_higher_cell = _check_common_cells(
        first["cells"].take(dense_rows), second["cells"].take(dense_cols), cell
    )
    count_mask = (
        link_mask[np.ix_(dense_rows, dense_cols)] & shares_cell & ~shares_higher_cell
    )
    emit_mask = link_mask.copy()
    count_mask &= ~_is_cross_shard_core_pair(
        first["core"].take(dense_rows), second["core"].take(dense_cols)
    )
    count_mask[:, second["part"].is_null().to_numpy()[dense_cols]] = False
    emit_mask[np.ix_(dense_rows, dense_cols)] &= ~shares_cell

    dense_nodes = np.concatenate([left_ids[dense_rows], right_ids[dense_cols]])
    n_links = np.concatenate(
        [count_mask @ right_copies[dense_cols], left_copies[dense_rows] @ count_mask]
    )
    query_idx, target_idx = np.nonzero(emit_mask)
    increments = {
        "n_links": right_copies[target_idx],
        "parent_links": left_copies[query_idx],
    }
    # Probe nodes represent no input rows, so they must not connect components.
    edge_rows, edge_cols = np.nonzero(
        link_mask & (left_copies[:, None] > 0) & (right_copies > 0)
    )
    children, parents = build_star_edges(left_ids[edge_rows], right_ids[edge_cols])
    return pa.concat_tables(
        [
            _build_result_rows(dense_nodes[n_links > 0], n_links=n_links[n_links > 0]),
            _build_result_rows(children, parent=parents),
            _build_result_rows(
                left_ids[query_idx], parent=right_ids[target_idx], **increments
            ),
        ]
    )


def _is_cross_shard_core_pair(
    left: pa.ChunkedArray, right: pa.ChunkedArray
) -> np.ndarray:
    """Return a pairwise mask of core placements that are different parts of the same cell. Nulls never match."""

    def field_equals(field: str) -> np.ndarray:
        left_values, right_values = (
            pc.struct_field(side, field).fill_null(0).to_numpy()
            for side in (left, right)
        )
        return left_values[:, None] == right_values

    return (
        left.is_valid().to_numpy()[:, None]
        & right.is_valid().to_numpy()
        & field_equals("cell")
        & ~field_equals("part")
    )


def _check_common_cells(
    left: pa.ChunkedArray, right: pa.ChunkedArray, cell: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two pairwise masks: whether the cell lists share any cell, and whether they share one above ``cell``."""
    common_cells = np.intersect1d(pc.list_flatten(left), pc.list_flatten(right))

    def build_membership_matrix(cell_lists: pa.ChunkedArray) -> np.ndarray:
        indices = (
            pc.index_in(pc.list_flatten(cell_lists), pa.array(common_cells, pa.int64()))
            .fill_null(-1)
            .to_numpy()
        )
        matrix = np.zeros((len(cell_lists), len(common_cells)), np.float32)
        matrix[
            pc.list_parent_indices(cell_lists).to_numpy()[indices >= 0],
            indices[indices >= 0],
        ] = 1
        return matrix

    left = build_membership_matrix(left)
    right = build_membership_matrix(right)
    return (
        left @ right.T > 0,
        left[:, common_cells > cell] @ right[:, common_cells > cell].T > 0,
    )


def _build_result_rows(node: np.ndarray, **overrides: np.ndarray) -> pa.Table:
    zeros = np.zeros(len(node), np.int64)
    columns = {
        "node": node,
        "n_links": zeros,
        "parent": node,
        "parent_links": zeros,
    } | overrides
    return pa.table(
        columns | {"single": np.full(len(node), "parent_links" in overrides)}
    )
