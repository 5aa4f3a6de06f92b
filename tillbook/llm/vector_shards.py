"""Overlapping clustering of unit vectors, with a model whose size is nearly independent of the number of clusters.

Centroids come from residual k-means: each is the sum of one codeword per codebook, so three codebooks of 256
codewords describe 16 million clusters, and finding a vector's nearest clusters takes 768 comparisons per candidate.
"""

import math
from typing import NamedTuple

import numpy as np

MAX_CODEBOOK_WORDS = 256
K_MEANS_ITERATIONS = 6
CORE_CANDIDATES = 4096
NO_CORE = -1


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise non-zero vectors in double precision, rescaling first so that their squares cannot overflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class Clusters(NamedTuple):
    """The codebooks, and the centroids of the *cores*: dense groups in which all pairs meet the similarity threshold.

    A core contains the vectors within half the threshold angle of its centroid; ``core_cosine`` is the half-angle's cosine.
    """

    codebooks: list[np.ndarray]
    cores: np.ndarray
    core_cosine: float

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_clusters: int,
        threshold: float,
        min_core_share: float,
    ) -> "Clusters":
        """Fit about ``n_clusters`` clusters on a randomly ordered sample, and find cores with at least ``min_core_share`` of it."""
        n_codebooks = max(1, math.ceil(math.log(n_clusters, MAX_CODEBOOK_WORDS)))
        residuals = sample.astype(np.float32)
        codebooks = []
        for _ in range(n_codebooks):
            codebooks.append(
                _k_means(residuals, math.ceil(n_clusters ** (1 / n_codebooks)))
            )
            residuals = (
                residuals
                - codebooks[-1][_distances(residuals, codebooks[-1]).argmin(axis=1)]
            )
        core_cosine = math.sqrt((1 + threshold) / 2) + 1e-9
        return cls(
            codebooks,
            _find_core_centres(sample[:CORE_CANDIDATES], core_cosine, min_core_share),
            core_cosine,
        )

    def nearest(self, unit_vectors: np.ndarray, overlap: int) -> np.ndarray:
        """Find each vector's ``overlap`` nearest clusters by beam search, and return their ids in ascending order."""
        residuals = unit_vectors[:, None, :].astype(np.float32)
        cluster_ids = np.zeros((len(unit_vectors), 1), np.int64)
        row_idx = np.arange(len(unit_vectors))[:, None]
        for codebook in self.codebooks:
            distances = _distances(residuals, codebook) + (residuals**2).sum(
                axis=2, keepdims=True
            )
            beam_idx, code_idx = np.divmod(
                distances.reshape(len(unit_vectors), -1).argsort(axis=1)[:, :overlap],
                len(codebook),
            )
            residuals = residuals[row_idx, beam_idx] - codebook[code_idx]
            cluster_ids = cluster_ids[row_idx, beam_idx] * len(codebook) + code_idx
        return np.sort(cluster_ids, axis=1)

    def core_of(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's core id, or ``NO_CORE``."""
        return (
            np.column_stack(
                [
                    np.full(len(unit_vectors), self.core_cosine),
                    unit_vectors @ self.cores.T,
                ]
            ).argmax(axis=1)
            + NO_CORE
        )

    def touching_cores(self) -> list[tuple[int, int]]:
        """Return the pairs of cores close enough that a vector from each could meet the similarity threshold."""
        min_cosine = math.cos(
            min(math.pi, 4 * math.acos(min(1.0, self.core_cosine)) + 1e-3)
        )
        return [
            (a, b)
            for a, b in np.argwhere(self.cores @ self.cores.T >= min_cosine).tolist()
            if a != b
        ]


def _distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared distances to each centroid, minus the vector's squared norm."""
    return (centroids**2).sum(axis=1) - 2 * np.tensordot(vectors, centroids.T, 1)


def _k_means(vectors: np.ndarray, k: int) -> np.ndarray:
    centroids = vectors[:k].copy()
    for _ in range(K_MEANS_ITERATIONS):
        assignments = _distances(vectors, centroids).argmin(axis=1)
        for cluster_id in np.unique(assignments):
            centroids[cluster_id] = vectors[assignments == cluster_id].mean(axis=0)
    return centroids


def _find_core_centres(
    sample: np.ndarray, core_cosine: float, min_share: float
) -> np.ndarray:
    sample_f32 = sample.astype(np.float32)
    adjacency = sample_f32 @ sample_f32.T >= core_cosine
    centroids = []
    neighbour_counts = adjacency.sum(axis=1)
    while neighbour_counts.max() >= max(3, min_share * len(sample)):
        members = np.flatnonzero(adjacency[neighbour_counts.argmax()])
        centroids.append(sample[members].mean(axis=0))
        neighbour_counts -= adjacency[:, members].sum(axis=1)
        neighbour_counts[members], adjacency[:, members] = 0, False
    return normalise_rows(np.array(centroids)) if centroids else sample[:0]
