"""Tests for random forests that are too large to assemble on the Spark driver."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import RandomForestClassifier
from reelwise.ml import forest
from reelwise.ml.forest import Forest, ForestModel, ForestParams
from tests.support import create_points_df, collect_sorted_rows


def test_large_forest_trains_on_executors_and_approximates_mllib_scores(
    spark, monkeypatch, tmp_path
):
    points = np.random.default_rng(3).uniform(-1, 1, (3_000, 4))
    train_df = create_points_df(
        spark, points, label=(points[:, 0] + points[:, 1] ** 2 > 0.3).astype(np.int32)
    )
    mllib_scores = collect_sorted_rows(
        Forest.of({"only": ForestParams(60, max_depth=5)})
        .fit(train_df)
        .probabilities(train_df)
    )

    monkeypatch.setattr(
        RandomForestClassifier,
        "fit",
        lambda *_: pytest.fail("MLlib was given a large forest."),
    )
    estimator = Forest.of({"only": ForestParams(100, max_depth=5)})
    model = estimator.fit(train_df)
    scores = collect_sorted_rows(model.probabilities(train_df))
    assert (
        np.mean(
            [
                abs(actual[2] - expected[2])
                for actual, expected in zip(scores, mllib_scores, strict=True)
            ]
        )
        < 0.03
    )
    assert (
        collect_sorted_rows(
            estimator.fit(train_df.repartition(11)).probabilities(train_df)
        )
        == scores
    )

    model.save(str(tmp_path / "forest"))
    chunk_sizes = []
    original_broadcast = forest.broadcast_value
    monkeypatch.setattr(
        forest,
        "broadcast_value",
        lambda *args: chunk_sizes.append(len(args[1].size))
        or original_broadcast(*args),
    )
    monkeypatch.setattr(forest, "NODES_PER_FETCH", model.settings.n_nodes // 3 + 1)
    chunked_scores = collect_sorted_rows(
        ForestModel.load(str(tmp_path / "forest")).probabilities(train_df)
    )
    assert [row[2] for row in chunked_scores] == pytest.approx(
        [row[2] for row in scores]
    )
    assert sum(chunk_sizes) == model.settings.n_nodes > 2 * max(chunk_sizes)


def test_single_traversal_scores_all_max_depth_and_min_split_settings():
    comparison_counts = []

    class ComparisonCountingArray(np.ndarray):
        def __ge__(self, values):
            comparison_counts.append(len(values))
            return np.asarray(self) >= values

    splits = {"feature": [0, -1, 0, -1, -1], "threshold": [0.5, None, 1.5, None, None]}
    links = {
        "node": [0, 1, 2, 5, 6],
        "left": [1, -1, 5, -1, -1],
        "right": [2, -1, 6, -1, -1],
    }
    nodes = {
        "family": ["gini-1"] * 5,
        "tree": [0] * 5,
        "node": links["node"],
        **splits,
        **links,
    }
    trees = forest._TreeArrays(
        pa.table(
            nodes | {"size": [8, 4, 4, 1, 3], "share": [0.125, 0.0, 0.25, 1.0, 0.0]}
        )
    )
    trees.threshold, features = trees.threshold.view(ComparisonCountingArray), np.array(
        [[0.0], [1.0], [2.0], [np.nan]]
    )
    trees.vote([ForestParams(1)], features)
    baseline_comparisons = sum(comparison_counts)
    votes = trees.vote(
        [
            *(ForestParams(1, min_split=size) for size in (4, 5, 9)),
            ForestParams(1, max_depth=1),
        ],
        features,
    )
    assert votes.T.tolist() == [
        [0, 1, 0, 0],
        [0, 0.25, 0.25, 0.25],
        [0.125] * 4,
        [0, 0.25, 0.25, 0.25],
    ]
    assert sum(comparison_counts) == 2 * baseline_comparisons > 0
