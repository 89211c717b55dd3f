"""Centroid-based clustering of the array column `features`: k-means and Ward linkage.

Both start from micro-clusters, as in BIRCH (Zhang et al., 1996): Spark aggregates all rows into a fixed
number of weighted means. Restarts and linkage are cheap on this summary, whereas each MLlib restart would
cost dozens of passes over the table. K-means is then refined on the full dataset.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.hashing import SEED
from reelwise.functions.lists import array_literal
from reelwise.matrices import map_matrices, nearest_centre_indices, to_matrix
from reelwise.ml.passes import sum_over_batches
from reelwise.ml.stage import Setting, Stage
from reelwise.operators.sampling import sample_exactly

MICRO_CLUSTERS = 2_048
N_RESTARTS = 20
MAX_ITERATIONS = 300
MAX_INLINE_CENTRES = 16


class MicroClusters(NamedTuple):
    """Weighted means that summarise the full dataset."""

    means: np.ndarray
    weights: np.ndarray


class Clustering(NamedTuple):
    """Cluster centres and their inertia, the sum of squared distances from each row to its nearest centre."""

    centres: np.ndarray
    inertia: float


def build_micro_clusters(
    points: DataFrame, max_clusters: int = MICRO_CLUSTERS, seed: int = SEED
) -> MicroClusters:
    """Build micro-clusters by assigning each row to the nearest of up to `max_clusters` sampled distinct points."""
    points = points.select("features")
    sampled_rows = sample_exactly(
        points.distinct(), "features", max_clusters, seed
    ).collect()
    if not sampled_rows:
        raise ValueError("There are no rows to cluster.")
    initial_centres = np.array([row.features for row in sampled_rows])
    (stats,) = _aggregate_cluster_stats(points, [initial_centres])
    non_empty = stats[:, 0] > 0
    return MicroClusters(
        _update_centres(initial_centres, stats)[non_empty], stats[non_empty, 0]
    )


def fit_kmeans(
    points: DataFrame, ks: Sequence[int], tolerance: float, seed: int = SEED
) -> dict[int, Clustering]:
    """Fit k-means for several values of k at once, running one Lloyd iteration for each per pass over the data.

    A clustering has converged when every centre is within `tolerance` of the mean of its rows.
    """
    points = points.select("features")
    micro_clusters = build_micro_clusters(points, seed=seed)
    rng = np.random.default_rng(seed)
    active = {k: _select_initial_centres(micro_clusters, k, rng) for k in ks}
    fitted = {}
    for _ in range(MAX_ITERATIONS):
        stats_by_k = dict(
            zip(active, _aggregate_cluster_stats(points, list(active.values())))
        )
        fitted |= {
            k: Clustering(active[k], float(stats[:, 1].sum()))
            for k, stats in stats_by_k.items()
        }
        updated = {
            k: _update_centres(active[k], stats) for k, stats in stats_by_k.items()
        }
        active = {
            k: new
            for k, new in updated.items()
            if np.linalg.norm(new - active[k], axis=1).max() > tolerance
        }
        if not active:
            return fitted
    raise RuntimeError(
        f"K-means did not converge in {MAX_ITERATIONS} passes. Raise the tolerance."
    )


class _ClusterSettings(Stage):
    k = Setting("the number of clusters", 3)
    output_col = Setting("the cluster number", "cluster")
    seed = Setting("the random seed", SEED)


class KMeans(_ClusterSettings, Estimator):
    """K-means initialised from the best of several k-means++ restarts. Clusters are numbered in sorted centre order."""

    tolerance = Setting("how far a final centre may be from the mean of its rows", 3e-4)

    def _fit(self, dataset: DataFrame) -> "CentroidModel":
        params = self.settings
        centres = sorted(
            fit_kmeans(dataset, [params.k], params.tolerance, params.seed)[
                params.k
            ].centres.tolist()
        )
        return CentroidModel(
            centres=centres,
            labels=list(range(len(centres))),
            output_col=params.output_col,
        )


class Ward(_ClusterSettings, Estimator):
    """Ward linkage on micro-clusters, followed by assigning each row to the nearest cluster mean.

    The final assignment smooths the micro-cluster boundaries and never increases the within-cluster sum of squares.
    """

    size = Setting("the number of micro-clusters", MICRO_CLUSTERS)

    def _fit(self, dataset: DataFrame) -> "CentroidModel":
        params = self.settings
        means = _compute_ward_centres(
            build_micro_clusters(dataset, params.size, params.seed), params.k
        )
        return CentroidModel(
            centres=means, labels=list(range(len(means))), output_col=params.output_col
        )


class CentroidModel(Stage, Model):
    """Adds the label of the nearest centre and the `distance` to it. Ties resolve to the first centre."""

    centres = Setting("one point per centre")
    labels = Setting("each centre's cluster number")
    label_type = Setting("the SQL type of the cluster numbers", "int")
    output_col = Setting("the cluster number", "cluster")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        params = self.settings
        distance = F.col("_nearest.distance")
        label = F.when(
            distance.isNotNull(),
            F.get(array_literal(params.labels, params.label_type), "_nearest.position"),
        )
        assigned_df = dataset.withColumn("_nearest", _nearest_centre(params.centres))
        return assigned_df.withColumns(
            {params.output_col: label, "distance": distance}
        ).drop("_nearest")


def _nearest_centre(centres: list[list[float]]) -> Column:
    """Return the nearest centre as a struct of `distance` and `position`.

    Uses native expressions (codegen) for a few centres, and a matrix product in an Arrow UDF for many.
    """
    if len(centres) <= MAX_INLINE_CENTRES:
        diffs = [
            [F.col("features")[i] - value for i, value in enumerate(centre)]
            for centre in centres
        ]
        candidates = (
            F.struct(
                F.sqrt(sum(diff * diff for diff in row)).alias("distance"),
                F.lit(index).alias("position"),
            )
            for index, row in enumerate(diffs)
        )
        return F.array_min(F.array(*candidates))
    centre_matrix = np.array(centres)

    def find_nearest(features: np.ndarray) -> pa.Array:
        indices = nearest_centre_indices(features, centre_matrix)
        distances = pa.array(
            np.linalg.norm(features - centre_matrix[indices], axis=1), from_pandas=True
        )
        return pa.StructArray.from_arrays(
            [distances, indices], ["distance", "position"]
        )

    return map_matrices(find_nearest, "distance double, position int", "features")


def _compute_cluster_stats(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Return each centre's total weight and weighted sums of squared distances and offsets over its assigned points."""
    assignments = nearest_centre_indices(points, centres)
    offsets = points - centres[assignments]
    terms = [np.ones(len(points)), (offsets**2).sum(axis=1), *offsets.T]
    return np.column_stack(
        [np.bincount(assignments, weights * term, len(centres)) for term in terms]
    )


def _aggregate_cluster_stats(
    points: DataFrame, centre_sets: list[np.ndarray]
) -> list[np.ndarray]:
    """Aggregate `_compute_cluster_stats` over all rows, for several sets of centres in a single pass."""

    def process_batch(batch: pa.RecordBatch) -> np.ndarray:
        features = to_matrix(batch["features"])
        return np.vstack(
            [
                _compute_cluster_stats(features, np.ones(len(features)), centres)
                for centres in centre_sets
            ]
        )

    ends = np.cumsum([len(centres) for centres in centre_sets])
    return np.split(
        sum_over_batches(
            points, process_batch, (ends[-1], centre_sets[0].shape[1] + 2)
        ),
        ends[:-1],
    )


def _update_centres(centres: np.ndarray, stats: np.ndarray) -> np.ndarray:
    return centres + stats[:, 2:] / np.maximum(stats[:, :1], 1)


def _select_initial_centres(
    summary: MicroClusters, k: int, rng: np.random.Generator
) -> np.ndarray:
    if len(summary.means) <= k:
        return summary.means
    return min(
        (_run_local_kmeans(summary, k, rng) for _ in range(N_RESTARTS)),
        key=lambda run: run.inertia,
    ).centres


def _run_local_kmeans(
    summary: MicroClusters, k: int, rng: np.random.Generator
) -> Clustering:
    """Run weighted k-means++ seeding (Arthur and Vassilvitskii, 2007) followed by Lloyd iterations."""
    means, weights = summary
    centres = np.empty((k, means.shape[1]))
    min_sq_distances = np.ones(len(means))
    for i in range(k):
        centres[i] = means[
            rng.choice(
                len(means), p=weights * min_sq_distances / (weights @ min_sq_distances)
            )
        ]
        sq_distances = ((means - centres[i]) ** 2).sum(axis=1)
        min_sq_distances = (
            np.minimum(min_sq_distances, sq_distances) if i else sq_distances
        )
    inertia = np.inf
    for _ in range(MAX_ITERATIONS):
        stats = _compute_cluster_stats(means, weights, centres)
        previous_inertia = inertia
        inertia = stats[:, 1].sum()
        centres = _update_centres(centres, stats)
        if inertia >= previous_inertia * (1 - 1e-4):
            break
    return Clustering(centres, inertia)


def _compute_ward_centres(summary: MicroClusters, k: int) -> list[list[float]]:
    """Merge micro-clusters by Ward linkage until `k` remain, and return their sorted means."""
    means = summary.means.copy("F")
    weights = summary.weights.copy()
    neighbour = np.zeros(len(means), int)
    min_cost = np.full(len(means), np.inf)
    stale = np.arange(len(means))
    for _ in range(len(means) - k):
        for cluster in stale:
            sq_distances = ((means - means[cluster]) ** 2).sum(axis=1)
            merge_costs = (
                sq_distances * weights * weights[cluster] / (weights + weights[cluster])
            )
            merge_costs[weights == 0] = merge_costs[cluster] = np.inf
            neighbour[cluster], min_cost[cluster] = (
                merge_costs.argmin(),
                merge_costs.min(),
            )
        target = min_cost.argmin()
        source = neighbour[target]
        means[target] = np.average(
            means[[target, source]], axis=0, weights=weights[[target, source]]
        )
        weights[target] += weights[source]
        weights[source], min_cost[source] = 0, np.inf
        # A merge never lowers a cluster's minimum cost, so only recompute those whose nearest neighbour was merged.
        stale = np.flatnonzero(
            ((neighbour == target) | (neighbour == source)) & (weights > 0)
        )
    return sorted(means[weights > 0].tolist())
