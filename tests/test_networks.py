"""Tests for neural network gradients, early stopping and model quality on held-out data."""

import tracemalloc

import numpy as np
import pytest

from reelwise.functions.hashing import hash_fraction
from reelwise.jobs import networks
from reelwise.ml import network
from reelwise.ml.layers import Dense, compute_loss_gradients, forward_pass
from reelwise.ml.network import DenseNetwork, Perceptron
from reelwise.plans.catalogue import read_cohort
from reelwise.plans.features import read_feature_table
from reelwise.plans.networks import build_dense_trainer
from reelwise.sources.models import load_model
from tests import brute_force
from tests.support import (
    append_input_file,
    assert_same_rows,
    copy_tables,
    create_points_df,
    read_input,
    read_report,
)

TWO_LAYERS = [Dense("hidden", ["features"], 16, "relu"), Dense("output", ["hidden"], 1)]


@pytest.fixture(scope="module")
def quadrants(spark):
    points = np.random.default_rng(5).uniform(-1, 1, (2000, 2))
    return create_points_df(
        spark, points, label=(points.prod(axis=1) > 0).astype(np.int32)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(4)
    layers = [
        Dense("text", ["terms"], 3, "sigmoid"),
        Dense("side", ["numbers"], 3, "relu"),
        Dense("hidden", ["text", "side", "numbers"], 4, "tanh"),
        Dense("output", ["hidden", "side"], 1),
    ]
    weights = [
        rng.normal(size=(input_dim + 1, layer.units)) / 2
        for layer, input_dim in zip(layers, [11, 2, 8, 7])
    ]
    inputs = {"terms": rng.normal(size=(6, 11)), "numbers": rng.normal(size=(6, 2))}
    labels = np.arange(6) % 2

    def compute_loss() -> float:
        logits = forward_pass(layers, weights, inputs)["output"][:, 0]
        return (np.logaddexp(0, logits) - labels * logits).sum()

    for matrix, gradient in zip(
        weights,
        compute_loss_gradients(
            layers, weights, forward_pass(layers, weights, inputs), labels
        ),
    ):
        direction = rng.normal(size=matrix.shape)
        base_loss = compute_loss()
        matrix += 1e-7 * direction
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            (direction * gradient).sum(), abs=1e-5
        )
        matrix -= 1e-7 * direction


@pytest.mark.parametrize(
    "network",
    [
        DenseNetwork.of(TWO_LAYERS, patience=12),
        Perceptron(units=16, patience=3, steps_per_round=25),
    ],
    ids=["summed", "perceptron"],
)
def test_early_stopping_respects_patience_and_restores_best_weights(quadrants, network):
    model = network.fit(quadrants)
    history = model.history().toPandas().set_index("round_no")
    best_round = history.index[history.restored].item()
    assert history.index.tolist() == list(
        range(1, best_round + network.settings.patience + 1)
    )
    assert history.index[history.improved].max() == best_round
    scores = model.transform(
        quadrants.where(hash_fraction("row_id", purpose="validation") < 0.2)
    ).toPandas()
    assert (
        ((scores.probability > 0.5) == scores.label).mean()
        == history.validation_accuracy[best_round]
        > 0.95
    )


@pytest.mark.parametrize(
    "network",
    [DenseNetwork.of(TWO_LAYERS, max_rounds=3), Perceptron(max_rounds=3)],
    ids=["summed", "perceptron"],
)
def test_weights_are_independent_of_partitioning(quadrants, network):
    baseline_model = network.fit(quadrants)
    repartitioned_model = network.fit(quadrants.repartition(7))
    assert baseline_model.history().count() == 3
    np.testing.assert_allclose(
        repartitioned_model.weights()[0], baseline_model.weights()[0], atol=1e-7
    )


@pytest.mark.parametrize("name", ["dense_network", "branch_network"])
def test_networks_meet_min_auc_and_reproduce_scores_after_reload(
    spark, medium_dir, tmp_path, name
):
    scores = getattr(networks, f"train_{name}")(spark, medium_dir, str(tmp_path))
    auc = brute_force.balanced_accuracy(scores.where("split = 'test'").toPandas())
    assert auc > 0.62 and read_report(
        tmp_path, f"{name}_metrics"
    ).auc.item() == pytest.approx(auc)

    expected = scores.select("row_id", "probability").toArrow()
    reloaded_scores = load_model(spark, str(tmp_path), name).transform(
        read_cohort(spark, medium_dir)
    )
    assert_same_rows(
        reloaded_scores.select("row_id", "probability").toArrow(), expected
    )
    if name == "branch_network":
        copy_tables(medium_dir, tmp_path, "movies", "stop_words", "ascii_folds")
        append_input_file(
            tmp_path, "network_weights", read_input(tmp_path, "branch_network_weights")
        )
        assert_same_rows(
            networks.score_saved_network(spark, str(tmp_path))
            .drop("prediction")
            .toArrow(),
            expected,
        )


def test_perceptron_meets_min_balanced_accuracy_on_movie_features(spark, medium_dir):
    cohort = read_feature_table(spark, medium_dir)
    trainer = build_dense_trainer("mllib")
    model = trainer.fit(cohort.where("split = 'train'"), {trainer.patience: 2})
    scores = model.transform(cohort.where("split = 'test'")).toPandas()
    assert (
        brute_force.balanced_accuracy(scores.eval("prediction = probability > 0.5"))
        > 0.62
    )


def test_training_stops_fifty_rounds_after_last_improvement(spark, large_dir):
    history = (
        networks.network_early_stopping(spark, large_dir)
        .toPandas()
        .set_index("round_no")
        .sort_index()
    )
    assert len(history) == history.index[history.restored].item() + 50
    previous_best = (
        history.validation_accuracy.where(history.improved).ffill().shift(fill_value=-1)
    )
    assert history.improved.equals(history.validation_accuracy - previous_best > 0.001)
    assert history.validation_accuracy[history.restored].item() > 0.65


def test_batch_stats_include_full_gradient_without_copying_input():
    rng = np.random.default_rng(1)
    points = rng.random((2_000, 200))
    labels = rng.integers(2, size=2_000)
    validation_mask = rng.random(2_000) < 0.2
    weights = [rng.normal(0, 0.1, shape) for shape in [(201, 16), (17, 1)]]
    tracemalloc.start()
    stats = network._compute_batch_stats(
        TWO_LAYERS, weights, points, labels, validation_mask
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    activations = forward_pass(
        TWO_LAYERS, weights, {"features": points[~validation_mask]}
    )
    expected = compute_loss_gradients(
        TWO_LAYERS, weights, activations, labels[~validation_mask]
    )
    np.testing.assert_allclose(
        stats[5:], np.concatenate(expected, axis=None), atol=1e-9
    )
    assert stats[:4].sum() == 2_000 and peak_bytes < points.nbytes
