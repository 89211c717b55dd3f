"""Gaussian mixture models with full covariance matrices, fitted on the `features` array column."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.hashing import SEED
from reelwise.matrices import map_matrices, to_matrix
from reelwise.ml.centroids import KMeans
from reelwise.ml.passes import sum_over_batches
from reelwise.ml.stage import Setting, Stage


class _MixtureComponents(NamedTuple):
    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    def memberships(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's membership probabilities and its log-likelihood up to a constant."""
        cholesky = np.linalg.cholesky(self.covariances)
        whitened = np.einsum(
            "kij,nkj->nki", np.linalg.inv(cholesky), points[:, None] - self.means
        )
        half_log_dets = np.log(np.diagonal(cholesky, axis1=1, axis2=2)).sum(axis=1)
        log_densities = (
            np.log(self.weights) - half_log_dets - (whitened**2).sum(axis=2) / 2
        )
        log_likelihoods = np.logaddexp.reduce(log_densities, axis=1)
        return np.exp(log_densities - log_likelihoods[:, None]), log_likelihoods


class GaussianMixture(Stage, Estimator):
    """Fits a mixture by expectation-maximisation (EM) with k-means initialisation and one data pass per iteration.

    MLlib's implementation initialises from random rows and does not regularise the variances, so a component can
    collapse onto an outlier or a nearly constant feature.
    """

    k = Setting("the number of components", 3)
    added_variance = Setting("what is added to every variance", 1e-6)
    tolerance = Setting(
        "the gain in mean log-likelihood below which the fit stops", 1e-3
    )
    max_steps = Setting("the most passes over the rows", 100)
    start = Setting("k-means centres to start from, if they are already known")
    output_col = Setting("the most probable component", "cluster")
    seed = Setting("the random seed", SEED)

    def _fit(self, dataset: DataFrame) -> "GaussianMixtureModel":
        settings = self.settings
        points = dataset.select("features")
        centres = np.array(
            settings.start
            or KMeans(k=settings.k, seed=settings.seed, tolerance=0.01)
            .fit(points)
            .settings.centres
        )
        reg_covar = settings.added_variance * np.eye(centres.shape[1])
        # Equal weights and small variances make the first iteration assign each row to its nearest centre.
        means = centres[np.arange(settings.k) % len(centres)]
        mixture = _MixtureComponents(
            np.full(settings.k, 1 / settings.k),
            means,
            np.stack([reg_covar] * settings.k),
        )
        log_likelihood = -np.inf
        for _ in range(settings.max_steps):
            previous, (mixture, log_likelihood) = log_likelihood, _run_em_step(
                points, mixture, reg_covar
            )
            if abs(log_likelihood - previous) < settings.tolerance:
                break
        else:
            raise RuntimeError(
                f"The mixture did not converge in {settings.max_steps} passes. Raise max_steps."
            )
        fitted_params = {
            name: values.tolist() for name, values in mixture._asdict().items()
        }
        return GaussianMixtureModel(**fitted_params, output_col=settings.output_col)


class GaussianMixtureModel(Stage, Model):
    """Adds a `memberships` column of component probabilities and the index of the most probable component."""

    weights = Setting("each component's share")
    means = Setting("each component's mean")
    covariances = Setting("each component's covariance matrix")
    output_col = Setting("the most probable component", "cluster")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        settings = self.settings
        mixture = _MixtureComponents(
            np.array(settings.weights),
            np.array(settings.means),
            np.array(settings.covariances),
        )
        memberships = map_matrices(
            lambda points: mixture.memberships(points)[0], "array<double>", "features"
        )
        prediction = (
            F.array_position("memberships", F.array_max("memberships")) - 1
        ).cast("int")
        return dataset.withColumn("memberships", memberships).withColumn(
            settings.output_col, prediction
        )


def _run_em_step(
    points: DataFrame, mixture: _MixtureComponents, reg_covar: np.ndarray
) -> tuple[_MixtureComponents, float]:
    """Run one EM iteration and return the updated mixture and the mean log-likelihood of the input mixture."""
    k, n_features = mixture.means.shape

    def compute_batch_stats(batch: pa.RecordBatch) -> np.ndarray:
        features = to_matrix(batch["features"])
        memberships, log_likelihoods = mixture.memberships(features)
        # Append a column of ones to the centred features so one product gives the weight, sums and sums of squares.
        offsets = [
            np.column_stack([features - mean, np.ones(len(features))])
            for mean in mixture.means
        ]
        moments = [
            (offset.T * membership) @ offset
            for offset, membership in zip(offsets, memberships.T)
        ]
        return np.append(moments, log_likelihoods.sum())

    totals = sum_over_batches(
        points, compute_batch_stats, (k * (n_features + 1) ** 2 + 1,)
    )
    moments = totals[:-1].reshape(k, n_features + 1, n_features + 1)
    sizes = moments[:, -1, -1] + np.finfo(float).eps
    moments = moments / sizes[:, None, None]
    mean_shifts = moments[:, -1, :-1]
    covariances = (
        moments[:, :-1, :-1]
        - mean_shifts[:, :, None] * mean_shifts[:, None, :]
        + reg_covar
    )
    return (
        _MixtureComponents(
            sizes / sizes.sum(), mixture.means + mean_shifts, covariances
        ),
        totals[-1] / sizes.sum(),
    )
