"""Single-machine reference implementations of the distributed algorithms, written for clarity and small inputs."""

import numpy as np
import pandas as pd

from reelwise.jobs.users_sql import USER_PROFILES
from reelwise.plans.plans_sql import FEATURES_CTE
from tests.support import run_sql


def load_scaled_profiles(folder: str) -> pd.DataFrame:
    """Return the min-max scaled user profiles, indexed by `user_id`."""
    profiles = (
        run_sql(USER_PROFILES, folder).to_pandas().set_index("user_id").sort_index()
    )
    return (profiles - profiles.min()) / (profiles.max() - profiles.min()).replace(0, 1)


def load_feature_matrix(folder: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the cohort's scaled feature matrix and its `split` and `label` columns, both indexed by `row_id`."""
    features = run_sql(f"WITH {FEATURES_CTE} FROM features", folder).to_pandas()
    row_metadata = features.groupby("row_id")[["split", "label"]].first()
    return (
        features.pivot(index="row_id", columns="feature", values="scaled"),
        row_metadata,
    )


def distances(left: np.ndarray, right: np.ndarray, p: int = 2) -> np.ndarray:
    return np.array([np.linalg.norm(right - point, p, axis=1) for point in left])


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in set(labels)
    )


def best_kmeans_inertia(points: np.ndarray, k: int, n_runs: int = 10) -> float:
    rng, inertias = np.random.default_rng(0), []
    for _ in range(n_runs):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            sq_distances = distances(centroids, points).min(axis=0) ** 2
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(len(points), p=sq_distances / sq_distances.sum())
                    ],
                ]
            )
        labels = None
        while not np.array_equal(
            labels, labels := distances(centroids, points).argmin(axis=0)
        ):
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        inertias.append(within_cluster_sum_of_squares(points, labels))
    return min(inertias)


def ward_labels(points: np.ndarray, k: int) -> np.ndarray:
    """Return Ward linkage cluster labels, using the Lance-Williams update on the full cost matrix."""
    costs = distances(points, points) ** 2 / 2
    sizes = np.ones(len(points))
    labels = np.arange(len(points))
    np.fill_diagonal(costs, np.inf)
    for _ in range(len(points) - k):
        a, b = np.unravel_index(costs.argmin(), costs.shape)
        merged = (
            (sizes + sizes[a]) * costs[a]
            + (sizes + sizes[b]) * costs[b]
            - sizes * costs[a, b]
        )
        costs[a] = costs[:, a] = merged / (sizes + sizes[a] + sizes[b])
        costs[b] = costs[:, b] = np.inf
        sizes[a] += sizes[b]
        labels[labels == b] = a
    return labels


def principal_components(points: np.ndarray, k: int) -> np.ndarray:
    centred = points - points.mean(axis=0)
    axes = np.linalg.svd(centred, full_matrices=False).Vh[:k]
    return (
        centred
        @ np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes]).T
    )


def stress(points: np.ndarray, embedding: np.ndarray) -> float:
    target_distances = distances(points, points)
    return np.sqrt(
        ((distances(embedding, embedding) - target_distances) ** 2).sum()
        / (target_distances**2).sum()
    )


def gaussian_mixture_em_step(
    points: np.ndarray, responsibilities: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run one EM step and return the mean log-likelihood and the updated responsibilities."""
    log_probs = []
    for weights in responsibilities.T:
        centred = points - np.average(points, axis=0, weights=weights)
        covariance = np.cov(points.T, aweights=weights, ddof=0) + 1e-6 * np.eye(
            points.shape[1]
        )
        sq_mahalanobis = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        log_probs.append(
            np.log(weights.mean())
            - (np.linalg.slogdet(2 * np.pi * covariance).logabsdet + sq_mahalanobis) / 2
        )
    log_likelihoods = np.logaddexp.reduce(log_probs, axis=0)
    return log_likelihoods.mean(), np.exp(log_probs - log_likelihoods).T


def silhouette_scores(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    scores = []
    for point, point_label in zip(points, labels):
        point_distances = np.linalg.norm(points - point, axis=1)
        n_others = (labels == point_label).sum() - 1
        a = point_distances[labels == point_label].sum() / max(n_others, 1)
        b = min(
            point_distances[labels == label].mean()
            for label in np.unique(labels)
            if label != point_label
        )
        scores.append((b - a) / max(a, b) if n_others else 0.0)
    return np.array(scores)


def kruskal_statistic(*samples: np.ndarray) -> float:
    pooled = pd.Series(np.concatenate(samples)).round(6)
    n = float(len(pooled))
    ties = pooled.value_counts().to_numpy(float)
    ranks = np.split(
        pooled.rank().to_numpy(), np.cumsum([len(sample) for sample in samples])[:-1]
    )
    h = 12 / (n * (n + 1)) * sum(
        group_ranks.sum() ** 2 / len(group_ranks) for group_ranks in ranks
    ) - 3 * (n + 1)
    return h / (1 - (ties**3 - ties).sum() / (n**3 - n))


def logistic_probabilities(
    x_train: np.ndarray, y_train: np.ndarray, c: float, x_test: np.ndarray
) -> np.ndarray:
    design = np.column_stack([x_train, np.ones(len(x_train))])
    weights = np.zeros(design.shape[1])
    penalty = np.diag([1.0] * x_train.shape[1] + [0.0])
    for _ in range(15):
        probs = 1 / (1 + np.exp(-design @ weights))
        hessian = c * (design.T * (probs * (1 - probs))) @ design + penalty
        weights -= np.linalg.solve(
            hessian, c * design.T @ (probs - y_train) + penalty @ weights
        )
    return 1 / (1 + np.exp(-x_test @ weights[:-1] - weights[-1]))


def balanced_accuracy(scores: pd.DataFrame) -> float:
    return (scores.prediction == scores.label).groupby(scores.label).mean().mean()
