"""Task-local nearest neighbor search: k-d tree partitioning and search over a bounded set of points."""

from collections.abc import Iterator

import numpy as np

from wardlens.operators.vectors import group_indices_by_key

LEAF_POINTS = 512
# Maximum number of query-point or query-cell pairs that a task holds in memory at once.
MAX_PAIRS_PER_BATCH = 1 << 19
NO_POINT = np.iinfo(np.int64).max


class KDTreeSplits:
    """Median splits that partition space into cells with roughly equal numbers of sample points.

    The tree is stored as arrays indexed by node. Values at most ``cut`` on a node's ``axis`` go to child
    ``left`` and the rest to ``left + 1``; ``low`` and ``high`` bound the node's region on that axis. A cell
    is a leaf node, marked by axis -1.
    """

    def __init__(self, sample: np.ndarray, leaf_size: int):
        unbounded = np.full(sample.shape[1], np.inf)
        regions = [(sample, -unbounded, unbounded)]
        nodes = []
        while len(nodes) < len(regions):
            points, low, high = regions[len(nodes)]
            regions[len(nodes)] = None
            axis, split = (
                self._best_cut(points) if len(points) > leaf_size else (-1, 0.0)
            )
            if axis < 0:
                nodes.append((-1, 0, 0.0, 0.0, 0.0))
                continue
            nodes.append((axis, len(regions), split, low[axis], high[axis]))
            axis_mask = np.arange(len(low)) == axis
            left_mask = points[:, axis] <= split
            regions.append((points[left_mask], low, np.where(axis_mask, split, high)))
            regions.append((points[~left_mask], np.where(axis_mask, split, low), high))
        self.axis, self.left, self.cut, self.low, self.high = map(
            np.array, zip(*nodes, strict=True)
        )

    @staticmethod
    def _best_cut(points: np.ndarray) -> tuple[int, float]:
        """Return the axis and split value that score best on spread and balance. The axis is -1 if none can split."""
        sample = points[:: max(1, len(points) // 256)]
        splits = np.median(sample, axis=0)
        splits = np.where(splits < sample.max(axis=0), splits, sample.mean(axis=0))
        left_fraction = (sample <= splits).mean(axis=0)
        scores = (
            np.abs(sample - splits).mean(axis=0) * left_fraction * (1 - left_fraction)
        )
        axis = int(scores.argmax())
        return (axis if scores[axis] > 0 else -1), splits[axis]

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell containing each vector."""
        node = np.zeros(len(vectors), np.int64)
        while len(rows := np.flatnonzero(self.axis[node] >= 0)):
            parent = node[rows]
            node[rows] = self.left[parent] + (
                vectors[rows, self.axis[parent]] > self.cut[parent]
            )
        return node

    def abroad(
        self, vectors: np.ndarray, radius: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (row, cell) batches for cells within mean squared distance ``radius``, excluding a vector's own."""
        own_cell = self.home(vectors)
        max_dist = radius * vectors.shape[1] * (1 + 1e-9)
        batch_size = max(1, 16 * MAX_PAIRS_PER_BATCH // len(self.axis))
        for start in range(0, len(vectors), batch_size):
            rows = np.arange(start, min(start + batch_size, len(vectors)))
            node = np.zeros(len(rows), np.int64)
            dist = np.zeros(len(rows))
            pairs = []
            while len(rows):
                is_internal = self.axis[node] >= 0
                pairs.append(
                    np.stack([rows, node])[:, ~is_internal & (node != own_cell[rows])]
                )
                rows = rows[is_internal]
                node = node[is_internal]
                dist = dist[is_internal]
                coord = vectors[rows, self.axis[node]]
                split = self.cut[node]
                # Crossing the split replaces this axis's contribution to the squared distance to the region.
                far_dist = (
                    dist
                    - (coord - np.clip(coord, self.low[node], self.high[node])) ** 2
                    + (coord - split) ** 2
                )
                visit_far = far_dist <= max_dist[rows]
                near = self.left[node] + (coord > split)
                far = self.left[node] + (coord <= split)
                rows = np.concatenate([rows, rows[visit_far]])
                node = np.concatenate([near, far[visit_far]])
                dist = np.concatenate([dist, far_dist[visit_far]])
            yield tuple(np.concatenate(pairs, axis=1))


class SearchParams:
    """Parameters for finding the ``k`` nearest points by mean squared difference, breaking ties by lowest id.

    ``decimals`` rounds distances before comparing them. A ``tolerance`` above 0 prunes cells that
    could only improve a neighbor's Euclidean distance by less than that fraction.
    """

    def __init__(self, k: int, decimals: int | None = None, tolerance: float = 0.0):
        self.k = k
        self.decimals = decimals
        self.tolerance = tolerance
        self.resolution = 0.0 if decimals is None else 10.0**-decimals

    def distance(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the mean squared difference between corresponding rows, rounded if ``decimals`` is set."""
        exact = np.square(a - b).mean(axis=1)
        return (
            exact
            if self.decimals is None
            else np.floor(exact * 10**self.decimals + 0.5) / 10**self.decimals
        )

    def reach(self, kth_distance: np.ndarray) -> np.ndarray:
        """Return the search radius beyond which cells can be pruned."""
        return (kth_distance + self.resolution) / (1 + self.tolerance) ** 2


class PointIndex:
    """A k-d tree index that limits each query to nearby leaves. A point's id is its row index."""

    def __init__(self, points: np.ndarray):
        self.splits = KDTreeSplits(points, LEAF_POINTS)
        self.leaves = {
            leaf: (rows, points[rows])
            for leaf, rows in group_indices_by_key(self.splits.home(points))
        }

    def search(
        self, queries: np.ndarray, radius: np.ndarray, params: SearchParams
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return distances and ids of each query's nearest neighbors within its radius, padded with ``NO_POINT``."""
        distances = np.repeat(radius[:, None], params.k, axis=1)
        ids = np.full(distances.shape, NO_POINT)
        for leaf, rows in group_indices_by_key(self.splits.home(queries)):
            self._improve(distances, ids, queries, rows, leaf, params)
        for rows, leaves in self.splits.abroad(queries, params.reach(distances[:, -1])):
            for leaf, pair_idx in group_indices_by_key(leaves):
                self._improve(distances, ids, queries, rows[pair_idx], leaf, params)
        return distances, ids

    def _improve(
        self,
        distances: np.ndarray,
        ids: np.ndarray,
        queries: np.ndarray,
        query_rows: np.ndarray,
        leaf: int,
        params: SearchParams,
    ) -> None:
        """Merge one leaf's points into the top-k neighbors of ``query_rows``, in place.

        A single-precision matrix product prefilters the pairs, with a margin for rounding
        error. Exact distances are computed only for the remaining candidates.
        """
        leaf_ids, points = self.leaves[leaf]
        k = params.k
        num_dims = points.shape[1]
        center = points.mean(axis=0)
        point_sq_norms = np.square(points - center).sum(axis=1)
        factors = np.vstack([-2 * (points - center).T, point_sq_norms]).astype(
            np.float32
        )
        error_margin = 4 * (num_dims + 4) * np.finfo(np.float32).eps
        for rows in np.array_split(
            query_rows, 1 + len(query_rows) * len(points) // MAX_PAIRS_PER_BATCH
        ):
            centered = queries[rows] - center
            query_sq_norms = np.square(centered).sum(axis=1)
            approx_scores = (
                np.hstack([centered, np.ones((len(rows), 1))], dtype=np.float32)
                @ factors
            )
            threshold = distances[rows, -1] * num_dims - query_sq_norms
            if len(points) >= k and (unbounded := np.isinf(threshold)).any():
                threshold[unbounded] = np.partition(
                    approx_scores[unbounded], k - 1, axis=1
                )[:, k - 1]
            threshold += params.resolution * num_dims + error_margin * (
                query_sq_norms + point_sq_norms.max()
            )
            # Negate the comparison so that products that overflowed to NaN remain candidates.
            i, j = np.divmod(
                np.flatnonzero(
                    ~(approx_scores > threshold.astype(np.float32)[:, None])
                ),
                len(points),
            )
            _update_nearest_neighbors(
                distances,
                ids,
                rows[i],
                params.distance(queries[rows[i]], points[j]),
                leaf_ids[j],
            )


def _update_nearest_neighbors(
    distances: np.ndarray,
    ids: np.ndarray,
    query_rows: np.ndarray,
    new_distances: np.ndarray,
    new_ids: np.ndarray,
) -> None:
    """Merge new candidates into the top-k neighbors, in place. ``query_rows`` holds each candidate's query index."""
    k = distances.shape[1]
    unique_rows = np.unique(query_rows)
    all_rows = np.concatenate([np.repeat(unique_rows, k), query_rows])
    all_distances = np.concatenate([distances[unique_rows].ravel(), new_distances])
    all_ids = np.concatenate([ids[unique_rows].ravel(), new_ids])
    order = np.lexsort((all_ids, all_distances, all_rows))
    top_k = order[np.searchsorted(all_rows[order], unique_rows)[:, None] + np.arange(k)]
    distances[unique_rows], ids[unique_rows] = all_distances[top_k], all_ids[top_k]
