"""NumPy helpers for nearest-neighbour search: spatial partitioning and per-block k-NN."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Distances are compared to nine decimal places, so values within the tolerance of a bound may tie.
DISTANCE_SCALE = 1e9
TIE_TOLERANCE = 2 / DISTANCE_SCALE
RELATIVE_ERROR = 1e-12

MAX_PAIRS_PER_BATCH = 1 << 20
# Cell size within a block scales with dimensionality, because pruning becomes less effective.
POINTS_PER_AXIS = 64


def pad_radius(radius: np.ndarray) -> np.ndarray:
    """Expand a search radius to allow for ties and floating-point error."""
    return radius * (1 + RELATIVE_ERROR) + TIE_TOLERANCE


@dataclass(frozen=True)
class KDTree:
    """A k-d tree whose leaves partition space into cells.

    Arrays are indexed by node. ``left`` is 0 for a leaf, and the right child is ``left + 1``.
    ``low`` and ``high`` are the node's bounds along its split axis.
    """

    axis: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def around(cls, points: np.ndarray, cell_size: int) -> KDTree:
        """Build a tree, splitting cells over ``cell_size`` on their highest-variance axis."""
        unbounded = np.full(points.shape[1], np.inf)
        queue = deque([(points, -unbounded, unbounded)])
        nodes = []
        while queue:
            left_child = len(nodes) + len(queue)
            subset, low, high = queue.popleft()
            stddev = (
                (subset - subset[0]).std(axis=0)
                if len(subset) > cell_size
                else np.zeros(1)
            )
            if not stddev.any():
                nodes.append((0, 0.0, 0, 0.0, 0.0))
                continue
            axis = stddev.argmax()
            threshold = _median_split_point(np.sort(subset[:, axis]))
            nodes.append((axis, threshold, left_child, low[axis], high[axis]))
            axis_mask = np.arange(len(low)) == axis
            goes_right = subset[:, axis] > threshold
            queue.append(
                (subset[~goes_right], low, np.where(axis_mask, threshold, high))
            )
            queue.append(
                (subset[goes_right], np.where(axis_mask, threshold, low), high)
            )
        return cls(*map(np.array, zip(*nodes)))

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the cell that contains each point."""
        node = np.zeros(len(points), dtype=np.int64)
        while len(active := np.flatnonzero(self.left[node])):
            curr = node[active]
            node[active] = self.left[curr] + (
                points[active, self.axis[curr]] > self.cut[curr]
            )
        return node

    def within(
        self, points: np.ndarray, radius: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (point index, cell, distance) batches for all cells within each point's radius."""
        zeros = np.zeros(len(points))
        stack = [(np.arange(len(points)), zeros.astype(np.int64), zeros)]
        while stack:
            point_idx, node, sq_dist = stack.pop()
            is_internal = self.left[node] > 0
            if not is_internal.any():
                yield point_idx, node, np.sqrt(sq_dist)
                continue
            coord = points[point_idx, self.axis[node]]
            goes_right = coord > self.cut[node]
            axis_offset = coord - np.clip(coord, self.low[node], self.high[node])
            far_sq_dist = sq_dist + np.maximum(
                (coord - self.cut[node]) ** 2 - axis_offset**2, 0
            )
            in_range = is_internal & (far_sq_dist <= radius[point_idx] ** 2)
            near = (
                point_idx,
                np.where(is_internal, self.left[node] + goes_right, node),
                sq_dist,
            )
            far = (
                point_idx[in_range],
                (self.left[node] + ~goes_right)[in_range],
                far_sq_dist[in_range],
            )
            if len(point_idx) > MAX_PAIRS_PER_BATCH:
                stack += [far, near]
            else:
                stack.append(tuple(map(np.concatenate, zip(near, far))))


def compute_centroids(points: np.ndarray, k: int) -> np.ndarray:
    """Return the centroids of ``k`` clusters seeded by farthest-point sampling."""
    dists = [np.linalg.norm(points - points[0], axis=1)]
    for _ in range(1, k):
        dists.append(
            np.linalg.norm(points - points[np.min(dists, axis=0).argmax()], axis=1)
        )
    means = [
        group.mean(axis=0)
        for group in group_by_key(np.argmin(dists, axis=0), points).values()
    ]
    return np.resize(means, (k, points.shape[1]))


def _median_split_point(values: np.ndarray) -> float:
    """Return a threshold between two distinct sorted values, as near the median as ties allow."""
    boundaries = np.flatnonzero(values[1:] > values[:-1])
    idx = boundaries[np.abs(boundaries + 1 - len(values) / 2).argmin()]
    midpoint = values[idx] / 2 + values[idx + 1] / 2
    return midpoint if values[idx] <= midpoint < values[idx + 1] else values[idx]


def group_by_key(keys: np.ndarray, values: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return dict(zip(unique_keys.tolist(), np.split(values[order], starts[1:])))


def _find_candidate_pairs(
    queries: np.ndarray, radius: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return candidates as (query, point, squared distance lower bound), plus tightened radii.

    Squared distances come from a single matrix product, so they are bounds, not exact values.
    """
    centroid = points.mean(axis=0)
    points = points - centroid
    queries = queries - centroid
    q_sq = np.einsum("ij,ij->i", queries, queries)
    p_sq = np.einsum("ij,ij->i", points, points)
    error = RELATIVE_ERROR * (q_sq + p_sq.max())
    partial_dist = queries @ (-2 * points.T)
    partial_dist += p_sq
    in_range = partial_dist <= (radius**2 + error - q_sq)[:, None]
    over_k = np.flatnonzero(in_range.view(np.uint8).sum(axis=1, dtype=np.int32) > k)
    if len(over_k):
        kth_sq_dist = (
            np.partition(partial_dist[over_k], k - 1)[:, k - 1] + (q_sq + error)[over_k]
        )
        radius[over_k] = np.minimum(radius[over_k], pad_radius(np.sqrt(kth_sq_dist)))
        in_range[over_k] = (
            partial_dist[over_k] <= (radius**2 + error - q_sq)[over_k, None]
        )
    row, column = np.divmod(np.flatnonzero(in_range), len(points))
    return row, column, partial_dist[row, column] + (q_sq - error)[row], radius


def nearest_in_block(
    queries: np.ndarray, radius: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (query, point, distance) for each query's ``k`` nearest points within its radius.

    Results are sorted by query, rounded distance and id. The cell containing each query is searched
    first to tighten its radius. Exact distances are then computed for the candidates from all
    cells in range.
    """
    tree = KDTree.around(
        points, cell_size=max(POINTS_PER_AXIS * points.shape[1], 2 * k)
    )
    points_by_cell = group_by_key(tree.home(points), np.arange(len(points)))
    radius = radius.copy()
    candidates = []

    def search_cell(cell: int, query_idx: np.ndarray) -> None:
        row, column, min_sq_dist, radius[query_idx] = _find_candidate_pairs(
            queries[query_idx], radius[query_idx], points[points_by_cell[cell]], k
        )
        candidates.append((query_idx[row], points_by_cell[cell][column], min_sq_dist))

    def search_cells(query_idx: np.ndarray, cells: np.ndarray) -> None:
        for cell, cell_queries in group_by_key(cells, query_idx).items():
            batch_size = max(1, MAX_PAIRS_PER_BATCH // len(points_by_cell[cell]))
            for start in range(0, len(cell_queries), batch_size):
                search_cell(cell, cell_queries[start : start + batch_size])

    containing_cells = tree.home(queries)
    search_cells(np.arange(len(queries)), containing_cells)
    for query_idx, cells, _ in tree.within(queries, radius):
        unvisited = cells != containing_cells[query_idx]
        search_cells(query_idx[unvisited], cells[unvisited])

    query, point, min_sq_dist = map(np.concatenate, zip(*candidates))
    in_range = min_sq_dist <= radius[query] ** 2
    query, point = query[in_range], point[in_range]
    distance = np.sqrt(((queries[query] - points[point]) ** 2).sum(axis=1))
    order = np.lexsort((ids[point], np.rint(distance * DISTANCE_SCALE), query))
    rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
    top_k = order[rank < k]
    return query[top_k], point[top_k], distance[top_k]
