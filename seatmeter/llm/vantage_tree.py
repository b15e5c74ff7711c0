"""Array-backed vantage-point trees for batched nearest-neighbour search."""

from collections import deque
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

LEAF_SIZE = 64

_NO_ID = np.iinfo(np.int64).max
_ROUNDING_TOLERANCE = 1e-12


class Regions(NamedTuple):
    """The top levels of a global vantage-point tree. Its leaves, numbered from 0, partition the vectors into regions.

    Node ``n`` routes vectors closer than ``radii[n]`` to ``points[n]`` to child ``2n + 1`` and the rest to ``2n + 2``.
    Vectors of other dimensions are truncated or padded, which never increases the distance between two of equal length.
    """

    points: np.ndarray
    radii: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, levels: int) -> Self:
        """Fit a tree of depth ``levels`` by repeatedly splitting the sample at the median distance."""
        regions = cls(
            np.zeros((2**levels - 1, sample.shape[1])), np.zeros(2**levels - 1)
        )
        queue = deque([sample])
        for node in range(len(regions.radii)):
            node_points, dists = queue.popleft(), np.empty(0)
            if len(node_points):
                regions.points[node] = _vantage_point(node_points)
                dists = distances(node_points, regions.points[node])
                regions.radii[node] = np.median(dists)
            queue += [
                node_points[dists < regions.radii[node]],
                node_points[dists >= regions.radii[node]],
            ]
        return regions

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the region that contains each point."""
        points, node = pad_or_truncate(points, self.points.shape[1]), np.zeros(
            len(points), np.int32
        )
        for _ in range(len(self.radii).bit_length()):
            node = (
                2 * node
                + 1
                + (distances(points, self.points[node]) >= self.radii[node])
            )
        return node - len(self.radii)

    def within(
        self, points: np.ndarray, max_distance: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each region with the indices of the points that may be within ``max_distance`` of it."""
        points, stack = pad_or_truncate(points, self.points.shape[1]), [
            (0, np.arange(len(points)))
        ]
        while stack:
            node, query_indices = stack.pop()
            if node >= len(self.radii):
                yield node - len(self.radii), query_indices
            elif len(query_indices):
                dists = distances(points[query_indices], self.points[node])
                radius = self.radii[node]
                threshold = max_distance[query_indices] + _ROUNDING_TOLERANCE * (
                    dists + radius
                )
                for child, gap in (
                    (2 * node + 1, dists - radius),
                    (2 * node + 2, radius - dists),
                ):
                    stack.append((child, query_indices[~(gap > threshold)]))


class VantageTree(NamedTuple):
    """Points stored in tree order. Each node is a contiguous range: vantage point, inner subtree, outer subtree.

    Attributes:
        ids: The id of each point.
        points: One row per point.
        radii: The distance that separates a node's two subtrees, stored at the index of its vantage point.
    """

    ids: np.ndarray
    points: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray) -> Self:
        """Build a tree from the given points."""
        order = np.arange(len(ids))
        radii = np.zeros(len(ids))
        stack = [(0, len(ids))]
        while stack:
            start, stop = stack.pop()
            if stop - start > LEAF_SIZE:
                node_points = points[order[start:stop]]
                dists = distances(node_points, _vantage_point(node_points))
                nearest_first = np.argsort(dists, kind="stable")
                order[start:stop] = order[start:stop][nearest_first]
                middle = _middle(start, stop)
                radii[start] = dists[nearest_first[middle - start]]
                stack += [(start + 1, middle), (middle, stop)]
        return cls(ids[order], points[order], radii)

    def search(self, nearest: "Nearest", relaxation: float) -> None:
        """Update ``nearest`` with every point that may be closer than a query's k-th distance over ``relaxation``.

        By the triangle inequality, the distance to a subtree's bounding sphere is a lower bound for all its points.
        The first pass descends to each query's own leaf to find neighbours for pruning; the second visits the rest.
        """
        all_indices = np.arange(len(nearest.queries))
        initial_leaf = np.full(len(all_indices), -1)
        for is_first_pass in (True, False):
            stack = [(0, len(self.ids), all_indices, np.zeros(len(all_indices)))]
            while stack:
                start, stop, query_indices, lower_bounds = stack.pop()
                in_range = ~(
                    lower_bounds * relaxation > nearest.distances[query_indices, -1]
                )
                query_indices = query_indices[in_range]
                lower_bounds = lower_bounds[in_range]
                if not len(query_indices):
                    continue
                if stop - start <= LEAF_SIZE:
                    nearest.offer(
                        query_indices[initial_leaf[query_indices] != start],
                        self.ids[start:stop],
                        self.points[start:stop],
                    )
                    if is_first_pass:
                        initial_leaf[query_indices] = start
                    continue
                dists = distances(nearest.queries[query_indices], self.points[start])
                signed_dists = dists - self.radii[start]
                middle = _middle(start, stop)
                tolerance = _ROUNDING_TOLERANCE * (dists + self.radii[start])
                if not is_first_pass:
                    nearest.offer(
                        query_indices,
                        self.ids[start : start + 1],
                        self.points[start : start + 1],
                    )
                for child, gap, in_child in (
                    ((start + 1, middle), signed_dists, signed_dists < 0),
                    ((middle, stop), -signed_dists, signed_dists >= 0),
                ):
                    selection = in_child if is_first_pass else slice(None)
                    stack.append(
                        (
                            *child,
                            query_indices[selection],
                            np.fmax(lower_bounds, gap - tolerance)[selection],
                        )
                    )


class Nearest:
    """Tracks the ``k`` nearest neighbours seen so far for a batch of queries, breaking ties by the smaller id.

    Points farther than a query's ``max_distance`` are ignored.

    Attributes:
        ids, distances: One row per query, nearest first. Unfilled slots have a distance just above ``max_distance``.
        comparisons: The number of candidate points considered, summed over all queries.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        skip_own_id: bool,
        max_distance: np.ndarray | float = np.inf,
    ) -> None:
        self._beyond = np.nextafter(max_distance, np.inf).reshape(-1, 1)
        self.query_ids, self.queries = query_ids, queries
        self.ids = np.full((len(queries), k), _NO_ID)
        self.distances = np.full((len(queries), k), self._beyond)
        self.comparisons = 0
        self._skip_own_id = skip_own_id
        self._squares = np.square(queries).sum(axis=1)

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query id, neighbour id and distance for each filled slot."""
        rows, ranks = np.nonzero(self.distances < self._beyond)
        return self.query_ids[rows], self.ids[rows, ranks], self.distances[rows, ranks]

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, points: np.ndarray
    ) -> None:
        """Merge candidate points into the top-k results of the queries at ``query_indices``."""
        self.comparisons += len(query_indices) * len(ids)
        # Prune most points with a matrix product, allowing for rounding error. Compute exact distances for the rest.
        squared_norm_sums = self._squares[query_indices, None] + np.square(points).sum(
            axis=1
        )
        squared_lower_bounds = (
            squared_norm_sums * (1 - 1e-10) - 2 * self.queries[query_indices] @ points.T
        )
        is_candidate = ~(
            squared_lower_bounds > np.square(self.distances[query_indices, -1:])
        )
        if self._skip_own_id:
            is_candidate &= self.query_ids[query_indices, None] != ids
        has_candidates = is_candidate.any(axis=1)
        query_indices = query_indices[has_candidates]
        is_candidate = is_candidate[has_candidates]
        rows, columns = np.nonzero(is_candidate)
        exact_distances = np.full(is_candidate.shape, np.inf)
        exact_distances[rows, columns] = distances(
            self.queries[query_indices[rows]], points[columns]
        )
        all_ids = np.hstack(
            [self.ids[query_indices], np.where(is_candidate, ids, _NO_ID)]
        )
        all_distances = np.hstack([self.distances[query_indices], exact_distances])
        top_k = np.lexsort((all_ids, all_distances))[:, : self.ids.shape[1]]
        self.ids[query_indices] = np.take_along_axis(all_ids, top_k, axis=1)
        self.distances[query_indices] = np.take_along_axis(all_distances, top_k, axis=1)


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute Euclidean distances between corresponding rows, or from each row to a single point."""
    dists = np.sqrt(np.square(points - others).sum(axis=1))
    # Squared values overflow float64 long before the distances do, so fall back to hypot for those rows.
    if (overflowed := np.isinf(dists)).any():
        dists[overflowed] = np.hypot.reduce(
            (points - others)[overflowed], axis=1, initial=0
        )
    return dists


def pad_or_truncate(points: np.ndarray, num_dims: int) -> np.ndarray:
    """Truncate or zero-pad the points to ``num_dims`` dimensions."""
    return np.pad(
        points[:, :num_dims], ((0, 0), (0, max(num_dims - points.shape[1], 0)))
    )


def _vantage_point(points: np.ndarray) -> np.ndarray:
    """Select the point farthest from the centroid, which gives a wide spread of distances."""
    return points[np.argmax(distances(points, points.mean(axis=0)))]


def _middle(start: int, stop: int) -> int:
    return (start + 1 + stop) // 2
