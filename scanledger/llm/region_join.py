"""Exact Jaccard join within one region, recursively split into Voronoi subregions while that reduces comparisons."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from scanledger.llm import arrays

# Added to search radii to allow for floating-point error in distances. Matches are decided in integer arithmetic.
DISTANCE_TOLERANCE = 1e-9

_NUM_PIVOTS = 12
_MAX_LEAF_PAIRS = 1024
_MAX_MATRIX_CELLS = 1 << 22


def join_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Join a tile's `is_left` rows to its other rows by Jaccard similarity.

    Returns each `doc_id`, the smallest id in its connected component as `root` and, for left rows, the total
    `copies` of the matching rows as `n_links`. Pairs whose `regions` overlap are counted in the shared region instead.
    """
    tile = tile.sort_by("doc_id")
    doc_ids, copies, is_left = (
        tile[name].to_numpy() for name in ["doc_id", "copies", "is_left"]
    )
    distinct_ids, nodes = arrays.factorize(doc_ids)
    roots = np.arange(len(distinct_ids))
    link_counts = np.zeros(len(tile), np.int64)
    region_sets = _ShingleSets(tile["regions"], percent)
    for left, right, is_match in _ShingleSets(tile["shingles"], percent).links(
        *map(np.flatnonzero, (is_left, ~is_left))
    ):
        should_count = is_match & (nodes[left, None] != nodes[right])
        if region_sets.sizes[left].any():
            should_count &= region_sets.overlaps(left, right)[0] == 0
        link_counts[left] += should_count @ copies[right]
        rows, columns = np.nonzero(is_match)
        _merge_components(roots, nodes[left[rows]], nodes[right[columns]])
    return pa.table(
        {"doc_id": doc_ids, "root": distinct_ids[roots[nodes]], "n_links": link_counts}
    )


class _ShingleSets:
    def __init__(self, shingles: pa.ChunkedArray, percent: int):
        self.values, self.bounds = arrays.from_list_array(shingles)
        self.sizes = np.diff(self.bounds)
        self.percent = percent

    def links(
        self, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the left rows, right rows and match matrix of each leaf region. Each match appears exactly once."""
        n_pairs = len(left) * len(right)
        subregions = (
            list(self._regions(left, right))
            if n_pairs > _MAX_LEAF_PAIRS and len(left) > 2 * _NUM_PIVOTS
            else []
        )
        if (
            subregions
            and sum(
                len(sub_left) * len(sub_right) for sub_left, sub_right in subregions
            )
            < 0.7 * n_pairs
        ):
            for sub_left, sub_right in subregions:
                yield from self.links(sub_left, sub_right)
        elif n_pairs:
            intersection_sizes, union_sizes = self.overlaps(left, right)
            yield left, right, 100 * intersection_sizes >= self.percent * union_sizes

    def _regions(
        self, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Partition the left rows by nearest pivot and yield each group with the right rows in its search radius."""
        pivots = left[:: len(left) // _NUM_PIVOTS]
        max_distance = 1 - self.percent / 100 + DISTANCE_TOLERANCE
        left_distances, right_distances = (
            1 - np.divide(*self.overlaps(side, pivots)) for side in (left, right)
        )
        nearest_pivots = left_distances.argmin(axis=1)
        min_right_distances = right_distances.min(axis=1)
        for pivot in np.unique(nearest_pivots):
            search_radius = np.minimum(
                min_right_distances + 2 * max_distance,
                left_distances[nearest_pivots == pivot, pivot].max() + max_distance,
            )
            yield left[nearest_pivots == pivot], right[
                right_distances[:, pivot] <= search_radius
            ]

    def overlaps(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute pairwise intersection and union sizes by multiplying incidence matrices of the common shingles."""
        shingles = [
            self.values[arrays.concat_ranges(self.bounds[side], self.sizes[side])]
            for side in (left, right)
        ]
        common_shingles, _ = arrays.factorize(
            shingles[0][arrays.look_up(*shingles) >= 0]
        )
        sparse_entries = [
            (
                len(side),
                np.repeat(np.arange(len(side)), self.sizes[side]),
                arrays.look_up(values, common_shingles),
            )
            for side, values in zip((left, right), shingles)
        ]
        intersection_sizes = np.zeros((len(left), len(right)), np.int64)
        width = max(
            1,
            min(
                len(common_shingles), _MAX_MATRIX_CELLS // max(intersection_sizes.shape)
            ),
        )
        for start in range(0, len(common_shingles), width):
            left_matrix, right_matrix = (
                _build_incidence_matrix(height, width, rows, columns - start)
                for height, rows, columns in sparse_entries
            )
            intersection_sizes += (left_matrix @ right_matrix.T).astype(np.int64)
        return (
            intersection_sizes,
            self.sizes[left, None] + self.sizes[right] - intersection_sizes,
        )


def _build_incidence_matrix(
    height: int, width: int, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    matrix = np.zeros((height, width), np.float32)
    in_bounds = (columns >= 0) & (columns < width)
    matrix[rows[in_bounds], columns[in_bounds]] = 1
    return matrix


def _merge_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the components of linked nodes in place, so each node points to the smallest node in its component."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
