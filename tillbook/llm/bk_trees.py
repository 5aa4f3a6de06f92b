"""Burkhard-Keller trees (BK-trees) over 64-bit fingerprints, batched in flat arrays.

A node's children are keyed by their Hamming distance to it. By the triangle inequality, a query with radius r at
distance d from a node only needs to follow the edges keyed d - r to d + r.
"""

from typing import NamedTuple

import numpy as np

from tillbook.llm.arrays import lengths_to_offsets, concat_ranges

# Hamming distances range from 0 to 64 inclusive.
N_DISTANCES = 65


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise number of differing bits."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


class Forest(NamedTuple):
    """BK-trees stored contiguously, each starting with its root.

    ``parents`` holds indices within the tree, with -1 for the root, and ``sizes`` holds the node count of each tree.
    """

    fingerprints: np.ndarray
    parents: np.ndarray
    sizes: np.ndarray

    @classmethod
    def grow(cls, fingerprints: np.ndarray, sizes: np.ndarray) -> "Forest":
        """Build one tree per contiguous group of distinct fingerprints, processing all trees level by level."""
        roots = np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
        parents = np.full(len(fingerprints), -1, np.int32)
        pending = np.flatnonzero(roots != np.arange(len(roots)))
        current = roots[pending]
        while len(pending):
            edge_keys = current * N_DISTANCES + hamming_distance(
                fingerprints[pending], fingerprints[current]
            )
            _, first_idx, edge_idx = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            children = pending[first_idx]
            parents[children] = current[first_idx] - roots[children]
            still_pending = children[edge_idx] != pending
            pending = pending[still_pending]
            current = children[edge_idx][still_pending]
        return cls(fingerprints, parents, sizes)

    def search(
        self, queries: np.ndarray, tree_ids: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search one tree per query and return the query and node indices of all matches within ``radius``."""
        roots = lengths_to_offsets(self.sizes)[:-1]
        children = np.flatnonzero(self.parents >= 0)
        parents = (self.parents + np.repeat(roots, self.sizes))[children]
        edge_keys = parents * N_DISTANCES + hamming_distance(
            self.fingerprints[children], self.fingerprints[parents]
        )
        order = np.argsort(edge_keys)
        edge_keys = edge_keys[order]
        children = children[order]

        query_idx = np.arange(len(queries))
        node_idx = roots[tree_ids]
        matched_queries = [query_idx[:0]]
        matched_nodes = [node_idx[:0]]
        while len(query_idx):
            distance = hamming_distance(queries[query_idx], self.fingerprints[node_idx])
            matched_queries.append(query_idx[distance <= radius])
            matched_nodes.append(node_idx[distance <= radius])
            start = np.searchsorted(
                edge_keys, node_idx * N_DISTANCES + np.maximum(distance - radius, 0)
            )
            stop = np.searchsorted(
                edge_keys,
                node_idx * N_DISTANCES + np.minimum(distance + radius + 1, N_DISTANCES),
            )
            query_idx = np.repeat(query_idx, stop - start)
            node_idx = children[concat_ranges(start, stop - start)]
        return np.concatenate(matched_queries), np.concatenate(matched_nodes)
