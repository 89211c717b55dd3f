"""Dimensionality reduction for the array column `features`."""

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.hashing import SEED
from reelwise.matrices import map_matrices, squared_distances
from reelwise.ml.centroids import build_micro_clusters
from reelwise.ml.stage import Setting, Stage

LAYOUT_ITERATIONS = 300
PLACEMENT_ITERATIONS = 20


class PrincipalComponents(Stage, Estimator):
    """Mean-centred PCA for a modest number of features, computed from a single covariance aggregation."""

    k = Setting("the number of components", 3)

    def _fit(self, dataset: DataFrame) -> "PrincipalComponentsModel":
        first_row = dataset.select("features").first()
        if first_row is None:
            raise ValueError("There are no rows to project.")
        feature_cols = [
            F.col("features")[index] for index in range(len(first_row.features))
        ]
        upper_indices = np.triu_indices(len(feature_cols))
        covariance_aggs = (
            F.covar_pop(feature_cols[i], feature_cols[j])
            for i, j in zip(*upper_indices)
        )
        means, upper_entries = dataset.agg(
            F.array(*map(F.avg, feature_cols)), F.array(*covariance_aggs)
        ).first()
        covariance = np.zeros((len(feature_cols), len(feature_cols)))
        covariance[upper_indices] = covariance[upper_indices[::-1]] = upper_entries
        axes, variances = _compute_principal_axes(covariance, self.settings.k)
        variance_ratios = variances / (np.trace(covariance) or 1.0)
        return PrincipalComponentsModel(
            means=means, axes=axes.tolist(), variance_shares=variance_ratios.tolist()
        )


class PrincipalComponentsModel(Stage, Model):
    """Projects `features` onto the principal axes, adding the array column `coordinates`."""

    means = Setting("each feature's mean")
    axes = Setting("the unit-length axes, by falling variance")
    variance_shares = Setting("the share of the total variance along each axis")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        centred = [
            F.col("features")[index] - mean
            for index, mean in enumerate(self.settings.means)
        ]
        projections = (
            sum(value * loading for value, loading in zip(centred, axis))
            for axis in self.settings.axes
        )
        return dataset.withColumn("coordinates", F.array(*projections))


class LandmarkScaling(Stage, Estimator):
    """Metric multidimensional scaling (MDS) in linear time.

    Micro-clusters serve as landmarks and are embedded by stress majorisation (de Leeuw, 1977). The
    model then embeds every row on the executors, aiming to preserve its distances to the landmarks.
    """

    k = Setting("the number of dimensions", 3)
    landmarks = Setting("the number of landmarks", 256)
    seed = Setting("the random seed", SEED)

    def _fit(self, dataset: DataFrame) -> "LandmarkScalingModel":
        settings = self.settings
        landmarks, weights = build_micro_clusters(
            dataset, settings.landmarks, settings.seed
        )
        shares = weights / weights.sum()
        centred = landmarks - shares @ landmarks
        axes, _ = _compute_principal_axes((centred.T * shares) @ centred, settings.k)
        weighted_distances = np.sqrt(squared_distances(landmarks, landmarks)) * shares
        layout = centred @ axes.T
        for _ in range(LAYOUT_ITERATIONS):
            layout = _majorisation_step(layout, weighted_distances, layout, shares)
        return LandmarkScalingModel(
            landmarks=landmarks.tolist(),
            shares=shares.tolist(),
            layout=layout.tolist(),
            axes=axes.tolist(),
        )


class LandmarkScalingModel(Stage, Model):
    """Embeds `features` relative to the landmarks, adding the array column `coordinates`."""

    landmarks = Setting("the landmarks' features")
    shares = Setting("the share of rows that each landmark stands for")
    layout = Setting("the landmarks' coordinates")
    axes = Setting(
        "principal axes, which give a row its first position beside the nearest landmark"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        settings = self.settings
        landmarks, shares, layout, axes = map(
            np.array,
            (settings.landmarks, settings.shares, settings.layout, settings.axes),
        )

        def embed(points: np.ndarray) -> np.ndarray:
            distances = np.sqrt(squared_distances(points, landmarks))
            nearest = distances.argmin(axis=1)
            weighted_distances = distances * shares
            positions = layout[nearest] + (points - landmarks[nearest]) @ axes.T
            for _ in range(PLACEMENT_ITERATIONS):
                positions = _majorisation_step(
                    positions, weighted_distances, layout, shares
                )
            # Round off floating-point noise, which depends on a row's position in the matrix products.
            return positions.round(7)

        return dataset.withColumn(
            "coordinates",
            map_matrices(embed, "array<double>", "features", rows_per_call=256),
        )


def _compute_principal_axes(
    covariance: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `k` principal axes, each signed so that its largest loading is positive, and their variances."""
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    axes = eigenvectors.T[::-1][:k]
    largest_loadings = axes[np.arange(len(axes)), np.abs(axes).round(12).argmax(axis=1)]
    return axes * np.sign(largest_loadings)[:, None], np.maximum(
        eigenvalues[::-1][:k], 0
    )


def _majorisation_step(
    positions: np.ndarray,
    weighted_distances: np.ndarray,
    layout: np.ndarray,
    shares: np.ndarray,
) -> np.ndarray:
    """Apply one SMACOF update, moving each point to the weighted mean of the positions implied by the landmarks.

    `weighted_distances` holds the feature-space distances to the landmarks, already multiplied by `shares`.
    """
    ratios = weighted_distances / np.sqrt(squared_distances(positions, layout) + 1e-12)
    return (
        shares @ layout
        + positions * ratios.sum(axis=1, keepdims=True)
        - ratios @ layout
    )
