"""Check nearest-neighbour search against brute-force pairwise distances."""

import tracemalloc

import numpy as np
import pytest

from reelwise import matrices
from reelwise.matrices import find_k_nearest
from reelwise.operators import neighbours
from reelwise.operators.neighbours import (
    VoteConfig,
    find_nearest_neighbours,
    compute_vote_shares,
)
from tests import brute_force
from tests.support import create_points_df, collect_sorted_rows


@pytest.fixture(scope="module")
def clouds() -> tuple[np.ndarray, np.ndarray]:
    """Return queries and points from overlapping clusters. A third of each are duplicates of one point."""
    rng = np.random.default_rng(2)
    rows = (rng.normal(size=(1500, 6)) + 2 * rng.integers(3, size=(1500, 1))).clip(0)
    rows[::3] = rows[0]
    return rows[:300], rows[300:]


@pytest.mark.parametrize(
    ("p", "block_rows"), [(2, 10_000), (1, 10_000), (2, 60), (1, 150)]
)
def test_exact_search_matches_brute_force_and_breaks_ties_by_lowest_key(
    spark, monkeypatch, clouds, p, block_rows
):
    monkeypatch.setattr(neighbours, "QUERIES_PER_TILE", 100)
    queries, points = clouds
    result = find_nearest_neighbours(
        create_points_df(spark, queries),
        create_points_df(spark, points),
        "row_id",
        25,
        p,
        1,
        block_rows,
    )
    result = result.toPandas().sort_values(["row_id", "rank"])
    distances = brute_force.distances(queries, points, p).round(12)
    assert (
        result.neighbour_row_id.tolist()
        == distances.argsort(axis=1, stable=True)[:, :25].ravel().tolist()
    )
    np.testing.assert_allclose(
        result.distance, np.sort(distances, axis=1)[:, :25].ravel(), atol=1e-11
    )


def test_approximate_search_meets_target_recall(spark, clouds):
    queries, points = clouds
    result = find_nearest_neighbours(
        create_points_df(spark, queries),
        create_points_df(spark, points),
        "row_id",
        25,
        2,
        0.92,
        90,
    )
    result = result.toPandas()
    distances = brute_force.distances(queries, points)
    assert result.groupby("row_id").neighbour_row_id.nunique().tolist() == [25] * len(
        queries
    )
    np.testing.assert_allclose(
        result.distance, distances[result.row_id, result.neighbour_row_id], atol=1e-11
    )
    assert (
        0.92
        <= (
            result.distance <= np.sort(distances, axis=1)[result.row_id, 24] + 1e-9
        ).mean()
        < 1
    )


def test_approximate_search_handles_fewer_than_k_points_and_empty_queries(spark):
    points = create_points_df(spark, [[0.0], [3.0], [3.0]])
    result = find_nearest_neighbours(
        create_points_df(spark, [[2.0]]), points, "row_id", 5, recall=0.9
    )
    assert collect_sorted_rows(
        result.select("rank", "neighbour_row_id", "distance")
    ) == [(1, 1, 1.0), (2, 2, 1.0), (3, 0, 2.0)]
    assert find_nearest_neighbours(
        points.limit(0), points, "row_id", 1, recall=0.9
    ).isEmpty()


def test_search_prunes_only_points_outside_radius(clouds):
    queries, points = clouds
    for p in (1, 2):
        expected = np.sort(brute_force.distances(queries, points, p), axis=1)[:, :25]
        radius = expected[:, 9]
        _, actual = find_k_nearest(queries, points, 25, p, radius)
        np.testing.assert_allclose(
            actual[expected <= radius[:, None]],
            expected[expected <= radius[:, None]],
            atol=1e-11,
        )
        assert np.isinf(actual[expected > radius[:, None] + 0.01]).all()


def test_search_preserves_precision_with_large_coordinates(spark):
    points = np.array([[1000.0, 3e-6], [1000.0, 1e-6], [1000.0, 2e-6]])
    result = find_nearest_neighbours(
        create_points_df(spark, [[1000.0, 0.0]]),
        create_points_df(spark, points),
        "row_id",
        2,
    )
    assert collect_sorted_rows(
        result.select("rank", "neighbour_row_id", "distance")
    ) == [(1, 1, 1e-6), (2, 2, 2e-6)]


def test_distance_weighting_gives_all_weight_to_exact_matches(spark):
    points = create_points_df(spark, [[0.0], [1.0], [4.0]], label=np.array([1, 0, 0]))
    neighbours_df = find_nearest_neighbours(
        create_points_df(spark, [[0.0], [2.0]]), points, "row_id", 50
    )
    shares = collect_sorted_rows(
        compute_vote_shares(
            neighbours_df,
            "row_id",
            {"equal": VoteConfig(2), "weighted": VoteConfig(50, weighting="distance")},
        )
    )
    assert shares == [
        (0, "equal", 0.5),
        (0, "weighted", 1.0),
        (1, "equal", 0.5),
        (1, "weighted", 0.25),
    ]


@pytest.mark.parametrize("least", [0, -1])
def test_manhattan_search_is_exact_without_copying_points_per_query(least):
    rng = np.random.default_rng(4)
    points = rng.uniform(least, 1, (8_000, 200))
    queries = rng.uniform(-1, 1, (4, 200)) * (
        rng.random((4, 200)) < [[1], [1], [0.1], [0]]
    )
    tracemalloc.start()
    indices, distances = find_k_nearest(queries, points, 5, 1)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    expected = np.abs(queries[:, None] - points).sum(axis=2)
    np.testing.assert_allclose(distances, np.sort(expected)[:, :5])
    assert (
        np.array_equal(indices, expected.argsort()[:, :5])
        and peak_bytes < 1.75 * points.nbytes
    )


@pytest.mark.parametrize("reach", [np.inf, 40.0])
@pytest.mark.parametrize("outlier", [0.0, 1e4])
def test_dense_manhattan_search_is_exact_with_quantized_candidates(
    monkeypatch, outlier, reach
):
    fallback_batch_sizes = []
    original_overlaps = matrices._overlaps
    monkeypatch.setattr(
        matrices,
        "_overlaps",
        lambda *args: fallback_batch_sizes.append(len(args[0]))
        or original_overlaps(*args),
    )
    rng = np.random.default_rng(4)
    queries = rng.normal(size=(200, 48))
    points = rng.normal(size=(1_300, 48))
    points[::100], points[7, 0], queries[1] = queries[0], outlier, 50
    indices, distances = find_k_nearest(queries, points, 10, 1, reach)
    exact_distances = np.abs(queries[:, None] - points).sum(axis=2).round(12)
    expected_indices = exact_distances.argsort(stable=True)[:, :10]
    within_radius = np.sort(exact_distances)[:, :10] <= reach
    assert (
        np.array_equal(indices[within_radius], expected_indices[within_radius])
        and within_radius.sum() > 100
    )
    np.testing.assert_allclose(
        distances[within_radius], np.sort(exact_distances)[:, :10][within_radius]
    )
    assert sum(fallback_batch_sizes) == (72 if outlier else 0)
