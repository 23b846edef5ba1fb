"""A hierarchical k-means tree that assigns vectors to leaves and supports best-bin-first search."""

import heapq
from collections.abc import Iterator

import numpy as np


class KMeansTree:
    """A k-means tree rooted at node 0. A node's children have consecutive IDs; leaves have no children."""

    def __init__(self, sample: np.ndarray, branching: int, leaf_size: int):
        rng = np.random.default_rng(0)
        clusters = [np.arange(len(sample))]
        self.children = []
        for cluster in clusters:
            n_clusters = min(branching, -(-len(cluster) // leaf_size))
            labels = _fit_k_means(sample[cluster], n_clusters, rng)
            children = (
                [cluster[labels == label] for label in np.unique(labels)]
                if np.ptp(labels)
                else []
            )
            self.children.append(range(len(clusters), len(clusters) + len(children)))
            clusters.extend(children)
        self.centers = np.array([sample[cluster].mean(axis=0) for cluster in clusters])
        # Estimate how far a node's vectors extend past its center in any one direction: the expected max of n normals.
        self.margins = np.array(
            [
                np.sqrt(2 * np.log(len(c)) * sample[c].var(axis=0).mean())
                for c in clusters
            ]
        )

    def __len__(self) -> int:
        return len(self.centers)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf ID, descending to the nearest center at every level."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            if children := self.children[node]:
                labels = _find_nearest_centers(
                    vectors[rows], self.centers[children.start : children.stop]
                )
                stack.extend(
                    (children[label], rows[labels == label])
                    for label in np.unique(labels)
                )
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, prioritizing unexplored branches by their expected best score."""
        direction = query / np.linalg.norm(query)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if children := self.children[node]:
                child_slice = slice(children.start, children.stop)
                for entry in zip(
                    (
                        -(
                            self.centers[child_slice] @ direction
                            + self.margins[child_slice]
                        )
                    ).tolist(),
                    children,
                ):
                    heapq.heappush(queue, entry)
            else:
                yield node


def _fit_k_means(
    vectors: np.ndarray, n_clusters: int, rng: np.random.Generator, n_iter: int = 12
) -> np.ndarray:
    centers = vectors[rng.choice(len(vectors), n_clusters, replace=False)]
    labels = np.zeros(len(vectors), int)
    for _ in range(n_iter if n_clusters > 1 else 0):
        labels = _find_nearest_centers(vectors, centers)
        one_hot = np.eye(n_clusters)[labels]
        is_nonempty = one_hot.any(axis=0)
        centers[is_nonempty] = (one_hot.T @ vectors)[is_nonempty] / one_hot.sum(axis=0)[
            is_nonempty, None
        ]
    return labels


def _find_nearest_centers(vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return ((centers**2).sum(axis=1) - 2 * vectors @ centers.T).argmin(axis=1)
