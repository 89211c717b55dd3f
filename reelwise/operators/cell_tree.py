"""Summaries of point clusters as k-d tree cells, with provable bounds on the mean distance to a cluster.

Let a cell's points have centroid m and mean squared distance v from it. By Jensen's inequality, their mean distance
from any point x is at least |x - m| and at most sqrt(|x - m|**2 + v), their root mean squared distance. The bounds
therefore tighten as the cells shrink. The sample only determines the splits; m and v are computed from all points.
"""

from dataclasses import dataclass

import numpy as np

from reelwise.matrices import row_slices, make_squared_distance_fn

# A cell whose mean squared distance from its centroid is at most this is treated as duplicates of one point.
DUPLICATE_SCATTER_TOLERANCE = 1e-24


@dataclass(frozen=True)
class CellTree:
    """One k-d tree per cluster, with cluster i rooted at node i. `lower` is the lower child's index, or -1 for a leaf."""

    axes: np.ndarray
    centres: np.ndarray
    lower: np.ndarray
    cluster_of: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, clusters: np.ndarray, n_clusters: int, n_cells: int
    ) -> "CellTree":
        """Split high-scatter leaves on their highest-variance axis until each cluster has `n_cells`, up to twice that."""
        axes, lower, cluster_of = (
            np.zeros(n_clusters, int),
            np.full(n_clusters, -1),
            np.arange(n_clusters),
        )
        nodes, centres = clusters.astype(int), np.zeros((n_clusters, sample.shape[1]))
        while True:
            sizes = np.bincount(nodes, minlength=len(lower))
            is_leaf = lower < 0
            centres[is_leaf] = (
                _sum_by_node(nodes, sample, len(lower)) / sizes.clip(min=1)[:, None]
            )[is_leaf]
            axis_scatter = _sum_by_node(
                nodes, (sample - centres[nodes]) ** 2, len(lower)
            )
            scatter = axis_scatter.sum(axis=1)
            n_leaves = np.bincount(cluster_of, is_leaf)
            mean_scatter = (np.bincount(cluster_of, scatter) / n_leaves)[cluster_of]
            is_splittable = scatter > np.maximum(
                0.9 * mean_scatter, sizes * DUPLICATE_SCATTER_TOLERANCE
            )
            to_split = np.flatnonzero(is_splittable & (n_leaves[cluster_of] < n_cells))
            if not len(to_split):
                return cls(axes, centres, lower, cluster_of)
            axes[to_split], lower[to_split] = axis_scatter[to_split].argmax(
                axis=1
            ), len(lower) + 2 * np.arange(len(to_split))
            lower, parents = np.append(
                lower, np.full(2 * len(to_split), -1)
            ), to_split.repeat(2)
            axes, centres, cluster_of = (
                np.concatenate([arr, arr[parents]])
                for arr in (axes, centres, cluster_of)
            )
            nodes = cls(axes, centres, lower, cluster_of)._step(sample, nodes)

    def moments(self, points: np.ndarray, clusters: np.ndarray) -> np.ndarray:
        """Return each node's point count, sum of squared offsets and sum of offsets from its centre (0 for non-leaves)."""
        nodes = clusters
        while (self.lower[nodes] >= 0).any():
            nodes = self._step(points, nodes)
        offsets = points - self.centres[nodes]
        return _sum_by_node(
            nodes,
            np.column_stack([np.ones(len(points)), (offsets**2).sum(axis=1), offsets]),
            len(self.lower),
        )

    def cells(self, moments: np.ndarray) -> list["Cells"]:
        """Build each cluster's cells from the `moments` summed over all points."""
        non_empty = np.flatnonzero(moments[:, 0])
        sizes = moments[non_empty, 0]
        means = moments[non_empty, 1:] / moments[non_empty, :1]
        centroids = self.centres[non_empty] + means[:, 1:]
        variances = means[:, 0] - (means[:, 1:] ** 2).sum(axis=1)
        cluster_masks = (
            self.cluster_of[non_empty] == cluster
            for cluster in np.unique(self.cluster_of)
        )
        return [
            Cells(sizes[mask], centroids[mask], variances[mask].clip(min=0))
            for mask in cluster_masks
        ]

    def _step(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        axes, lower = self.axes[nodes], self.lower[nodes]
        return np.where(
            lower < 0,
            nodes,
            lower + (points[np.arange(len(points)), axes] > self.centres[nodes, axes]),
        )


@dataclass(frozen=True)
class Cells:
    """Summary statistics for the cells of one cluster."""

    sizes: np.ndarray
    centroids: np.ndarray
    variances: np.ndarray

    def distance_sums(self, points: np.ndarray) -> np.ndarray:
        """Return three rows: the lower bound, estimate and upper bound of each point's total distance to the cluster."""
        sq_distance_fn = make_squared_distance_fn(self.centroids)
        bounds = np.empty((2, len(points)))
        for chunk in row_slices(len(points), max(4, 2**16 // len(self.sizes))):
            sq_distances = sq_distance_fn(points[chunk])
            bounds[:, chunk] = (
                np.sqrt(sq_distances) @ self.sizes,
                np.sqrt(sq_distances + self.variances) @ self.sizes,
            )
        # For a distant point, only the variance orthogonal to the direction of the centroid adds to the distance.
        orthogonal_fraction = 1 - 1 / points.shape[1]
        return np.stack(
            [
                bounds[0],
                bounds[0] + orthogonal_fraction * (bounds[1] - bounds[0]),
                bounds[1],
            ]
        )


def _sum_by_node(nodes: np.ndarray, values: np.ndarray, n_nodes: int) -> np.ndarray:
    return np.column_stack([np.bincount(nodes, column, n_nodes) for column in values.T])
