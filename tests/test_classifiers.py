"""Test logistic regression, random forests, hyperparameter tuning, and the training and scoring jobs."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from reelwise.ml import forest
from reelwise.ml.forest import Forest, ForestModel, ForestParams
from reelwise.operators.relational import stack
from reelwise.plans.features import filter_encodable_requests, encode_cohort
from reelwise.sources.tables import read_table
from tests.support import create_points_df, collect_sorted_rows


@pytest.fixture(scope="module")
def chessboard() -> tuple[np.ndarray, np.ndarray]:
    """Return an XOR dataset (not linearly separable) with two noise features. A third of the rows are duplicates."""
    points = np.random.default_rng(3).uniform(-1, 1, (3000, 4))
    points[:2000:2] = points[0]
    return points, (points[:, 0] * points[:, 1] > 0).astype(np.int32)


@pytest.mark.parametrize("max_rows", [None, 1_500])
def test_forest_learns_and_respects_hyperparameters_on_full_or_sampled_data(
    spark, monkeypatch, chessboard, tmp_path, max_rows
):
    df = create_points_df(spark, chessboard[0], label=chessboard[1])
    train_df = df.where("row_id < 2500")
    test_df = df.where("row_id >= 2500")
    variants = {
        "deep": ForestParams(trees=30),
        "stump": ForestParams(trees=1, max_depth=1),
        "two levels": ForestParams(trees=1, max_depth=2),
        "unsplit": ForestParams(trees=1, min_split=5_000),
        "large leaves": ForestParams(trees=2, criterion="entropy", min_leaf=60),
    }
    model = Forest.of(variants, max_rows=max_rows).fit(train_df)
    scores = model.transform(test_df).toPandas()
    accuracy = (
        ((scores.probability > 0.5) == scores.label)
        .groupby(scores.variant)
        .agg(["size", "mean"])
    )
    n_distinct_scores = scores.groupby("variant").probability.nunique()
    assert accuracy["size"].tolist() == [500] * 5 and accuracy["mean"].deep > 0.93
    assert (n_distinct_scores.unsplit, n_distinct_scores.stump) == (
        1,
        2,
    ) and 2 < n_distinct_scores["two levels"] <= 4
    nodes = model.table.toPandas()
    assert nodes["size"][nodes.family == "entropy-60"].min() >= 60
    assert nodes["size"][nodes.node == 0].mean() == pytest.approx(
        max_rows or 2500, rel=0.05
    )

    model.save(str(tmp_path / "forest"))
    expected = collect_sorted_rows(model.probabilities(test_df))
    assert (
        collect_sorted_rows(
            ForestModel.load(str(tmp_path / "forest")).probabilities(test_df)
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            Forest.of(variants, max_rows=max_rows)
            .fit(train_df.repartition(7))
            .probabilities(test_df)
        )
        == expected
    )

    monkeypatch.setattr(forest, "MAX_BROADCAST_NODES", len(nodes) // 3)
    multi_pass_rows = collect_sorted_rows(
        ForestModel.load(str(tmp_path / "forest")).probabilities(test_df)
    )
    assert [row[2] for row in multi_pass_rows] == pytest.approx(
        [row[2] for row in expected]
    )


def test_forest_is_broadcast_once_and_rejects_incompatible_model_format(
    spark, monkeypatch
):
    df = create_points_df(spark, [[0], [1]] * 10, label=np.arange(20) % 2)
    broadcast_calls = []
    original_broadcast = forest.broadcast_value
    monkeypatch.setattr(
        forest,
        "broadcast_value",
        lambda *args: broadcast_calls.append(1) or original_broadcast(*args),
    )
    model = Forest().fit(df)
    assert (
        model.transform(df).count() == model.transform(df).count() == 20
        and len(broadcast_calls) == 1
    )

    incompatible_model = ForestModel(
        model.table.withColumn("left", F.lit(None).cast("int"))
    )
    with pytest.raises(RuntimeError, match="version of MLlib"):
        incompatible_model.transform(df)


def test_forest_predicts_zero_probability_when_all_labels_are_zero(spark):
    df = create_points_df(spark, [[0], [1]] * 10, label=np.zeros(20, np.int32))
    assert collect_sorted_rows(
        Forest().fit(df).transform(df).select("probability").distinct()
    ) == [(0,)]


def test_forest_fit_raises_on_empty_input(spark):
    with pytest.raises(ValueError, match="no rows"):
        Forest().fit(create_points_df(spark, [[0]], label=np.array([1])).limit(0))
