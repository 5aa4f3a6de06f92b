"""Flat proximity graph construction and range search over a shard of unit vectors.

Based on Subramanya et al., "DiskANN" (2019) and Manohar, Kim and Blelloch, "Range retrieval with graph-based indices"
(2025). The adjacency array has one row of neighbours per node, padded with -1. Pruning is vectorized across all nodes,
and search across all queries.
"""

import numpy as np

from tillbook.llm.arrays import lengths_to_offsets, concat_ranges, slice_by_budget

NEAR_CANDIDATES = 48
FAR_CANDIDATES = 16
# An edge is pruned if an already selected neighbour is closer to its target by at least this factor.
PRUNING_ALPHA = 1.2
MAX_FLOATS_PER_BATCH = 1 << 21


def build_proximity_graph(unit_vectors: np.ndarray, degree: int) -> np.ndarray:
    """Select up to ``degree`` neighbours per node by pruning nearest, random and reverse-neighbour candidates."""
    n_nodes = len(unit_vectors)
    cosines = unit_vectors @ unit_vectors.T
    nearest = np.argpartition(-cosines, min(NEAR_CANDIDATES, n_nodes - 1), axis=1)[
        :, : NEAR_CANDIDATES + 1
    ]
    random_candidates = np.random.default_rng(0).integers(
        n_nodes, size=(n_nodes, FAR_CANDIDATES)
    )
    first_pass = _prune(cosines, np.hstack([nearest, random_candidates]), degree)
    return _prune(
        cosines,
        np.hstack([first_pass, _reverse_neighbours(first_pass, cosines)]),
        degree,
    )


def find_medoid(unit_vectors: np.ndarray) -> int:
    """Return the index of the node with the highest total cosine similarity to all others."""
    return int((unit_vectors @ unit_vectors.sum(axis=0)).argmax())


def range_search(
    unit_vectors: np.ndarray,
    adjacency: np.ndarray,
    entry_nodes: np.ndarray,
    beam: int,
    floor: float,
) -> np.ndarray:
    """Query with every node and return a boolean matrix of the matches found with cosine similarity >= ``floor``.

    A greedy beam search moves from each entry node towards its query. A breadth-first search then expands from the
    query and all matches so far, treating edges as undirected, until it finds no new matches. Results are never capped.
    """
    n_nodes = len(unit_vectors)
    visited, matches = np.zeros((2, n_nodes, n_nodes), bool)

    def visit(queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        cosines = pair_cosines(unit_vectors, queries, nodes)
        visited[queries, nodes], matches[queries, nodes] = True, cosines >= floor
        return cosines

    queries = np.arange(n_nodes)
    nodes, cosines, expanded = (
        entry_nodes[:, None],
        visit(queries, entry_nodes)[:, None],
        np.zeros((n_nodes, 1), bool),
    )
    while len(queries):
        best_unexpanded = np.arange(len(queries)), expanded.argmin(axis=1)
        expanded[best_unexpanded] = True
        neighbours = adjacency[nodes[best_unexpanded]]
        unvisited = (neighbours >= 0) & ~visited[queries[:, None], neighbours]
        neighbour_cosines = np.full(neighbours.shape, -np.inf, unit_vectors.dtype)
        neighbour_cosines[unvisited] = visit(
            queries[unvisited.nonzero()[0]], neighbours[unvisited]
        )
        merged = (
            np.hstack([nodes, neighbours]),
            np.hstack([cosines, neighbour_cosines]),
            np.hstack([expanded, ~unvisited]),
        )
        beam_idx = np.argsort(-merged[1], axis=1)[:, :beam]
        nodes, cosines, expanded = (
            np.take_along_axis(array, beam_idx, axis=1) for array in merged
        )
        is_active = ~expanded.all(axis=1)
        queries, nodes, cosines, expanded = (
            array[is_active] for array in (queries, nodes, cosines, expanded)
        )

    offsets, targets = _to_undirected_csr(adjacency)
    np.fill_diagonal(matches, True)
    frontier = matches.nonzero()
    while len(frontier[0]):
        (queries, nodes), reached = frontier, np.zeros_like(visited)
        degrees = offsets[nodes + 1] - offsets[nodes]
        for chunk in slice_by_budget(degrees, MAX_FLOATS_PER_BATCH):
            reached[
                np.repeat(queries[chunk], degrees[chunk]),
                targets[concat_ranges(offsets[nodes[chunk]], degrees[chunk])],
            ] = True
        queries, nodes = (reached & ~visited).nonzero()
        in_range = visit(queries, nodes) >= floor
        frontier = queries[in_range], nodes[in_range]
    return matches


def pair_cosines(
    unit_vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the cosine similarity of each node pair, using the dtype of ``unit_vectors``."""
    cosines = np.empty(len(left), unit_vectors.dtype)
    chunk_size = MAX_FLOATS_PER_BATCH // 8 // unit_vectors.shape[1] + 1
    for start in range(0, len(left), chunk_size):
        chunk = slice(start, start + chunk_size)
        cosines[chunk] = np.einsum(
            "ij,ij->i", unit_vectors[left[chunk]], unit_vectors[right[chunk]]
        )
    return cosines


def _prune(cosines: np.ndarray, candidates: np.ndarray, degree: int) -> np.ndarray:
    """Apply alpha pruning: repeatedly select each node's nearest candidate and drop the candidates it dominates."""
    nodes = np.arange(len(candidates))
    candidates = np.take_along_axis(
        candidates, np.argsort(-cosines[nodes[:, None], candidates], axis=1), axis=1
    )
    # For unit vectors, cosine distance is half the squared Euclidean distance.
    distances = 1 - cosines[nodes[:, None], candidates]
    is_eligible = (candidates >= 0) & (candidates != nodes[:, None])
    adjacency = np.full((len(nodes), degree), -1)
    for slot in range(degree):
        adjacency[:, slot] = np.where(
            is_eligible.any(axis=1), candidates[nodes, is_eligible.argmax(axis=1)], -1
        )
        selected = adjacency[:, [slot]]
        is_eligible &= (candidates != selected) & (
            PRUNING_ALPHA**2 * (1 - cosines[selected, candidates]) > distances
        )
    return adjacency


def _edges(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (adjacency >= 0).nonzero()[0], adjacency[adjacency >= 0]


def _reverse_neighbours(adjacency: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    """Return each node's nearest incoming neighbours."""
    sources, targets = _edges(adjacency)
    order = np.lexsort((-cosines[sources, targets], targets))
    sources, targets = sources[order], targets[order]
    slots = np.arange(len(targets)) - np.searchsorted(targets, targets)
    incoming = np.full(adjacency.shape, -1)
    in_bounds = slots < adjacency.shape[1]
    incoming[targets[in_bounds], slots[in_bounds]] = sources[in_bounds]
    return incoming


def _to_undirected_csr(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the undirected graph in CSR format, as row offsets and neighbour indices."""
    has_edge = np.zeros((len(adjacency), len(adjacency)), bool)
    has_edge[_edges(adjacency)] = True
    has_edge = has_edge | has_edge.T
    return lengths_to_offsets(has_edge.sum(axis=1)), has_edge.nonzero()[1]
