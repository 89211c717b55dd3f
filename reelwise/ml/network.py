"""Neural network classifiers, trained in rounds with early stopping on validation accuracy.

`Perceptron` wraps MLlib's implementation, which supports neither branching nor ReLU and takes about ten passes a round.
For a `DenseNetwork`, Spark aggregates the exact full-batch gradient once per round, as it does for logistic
regression. Tasks are stateless and make no local weight updates, so results do not depend on the cluster size.
"""

import logging
import math
from abc import abstractmethod
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import asdict
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.hashing import SEED, hash_fraction, seeded_hash
from reelwise.matrices import map_matrices, row_slices, sigmoid, unpack_arrays
from reelwise.ml.layers import Dense, compute_loss_gradients, forward_pass
from reelwise.ml.passes import pack_blocks, sum_over_blocks
from reelwise.ml.stage import Setting, Stage, TableModel
from reelwise.runtime import run_concurrently, create_literal_df, materialize

log = logging.getLogger(__name__)

MAX_ROWS_PER_TASK = 100_000
# Small enough for a chunk's layer activations to fit in the CPU cache.
ROWS_PER_CHUNK = 256
# Armijo condition: accept a step if it achieves this fraction of the loss decrease predicted by the gradient.
SUFFICIENT_DECREASE = 1e-4


class _RoundResult(NamedTuple):
    weights: list[np.ndarray]
    train_accuracy: float
    validation_accuracy: float


class NetworkTrainer(Stage, Estimator):
    """Base estimator that fits `label` with a validation holdout and keeps the weights from the best round."""

    key_col = Setting("the column that identifies a row", "row_id")
    validation_share = Setting("the share of rows held out to decide when to stop", 0.2)
    patience = Setting("how many rounds without improvement end the training", 50)
    min_gain = Setting(
        "the gain in validation accuracy that an improvement must exceed", 0.001
    )
    max_rounds = Setting("the most rounds", 1_000)
    seed = Setting("the random seed", SEED)

    @property
    @abstractmethod
    def layers(self) -> list[Dense]:
        """The layers, in evaluation order."""

    @abstractmethod
    def _rounds(self, df: DataFrame) -> Iterator[_RoundResult]:
        """Train indefinitely on the rows that are not `held_out`, yielding one result per round."""

    def _fit(self, dataset: DataFrame) -> "NetworkModel":
        settings = self.settings
        held_out = (
            hash_fraction(settings.key_col, purpose="validation", seed=settings.seed)
            < settings.validation_share
        )
        n_rows, n_held_out = dataset.agg(F.count("*"), F.count_if(held_out)).first()
        if not 0 < n_held_out < n_rows:
            raise ValueError(
                f"{n_rows} training rows are too few to hold out validation rows."
            )
        # More tasks speed up a pass, but each one produces another full gradient to aggregate.
        n_tasks = max(math.isqrt(n_rows) // 20, n_rows // MAX_ROWS_PER_TASK) + 1
        shard_key = seeded_hash(settings.key_col, purpose="shard", seed=settings.seed)
        sharded_df = dataset.repartition(n_tasks, shard_key).sortWithinPartitions(
            shard_key
        )
        rounds = self._rounds(
            sharded_df.select(
                *_input_columns(self.layers), "label", held_out.alias("held_out")
            )
        )

        history = []
        best_round = 0
        best = _RoundResult([], -1.0, -1.0)
        for round_no, result in enumerate(islice(rounds, settings.max_rounds), start=1):
            if (
                improved := result.validation_accuracy - best.validation_accuracy
                > settings.min_gain
            ):
                best_round, best = round_no, result
                log.info(
                    "Validation accuracy rose to %.4f in training round %d",
                    best.validation_accuracy,
                    round_no,
                )
            history.append(
                [round_no, result.train_accuracy, result.validation_accuracy, improved]
            )
            if round_no - best_round >= settings.patience:
                break
        return NetworkModel.of(
            dataset.sparkSession,
            self.layers,
            best.weights,
            rounds=history,
            best_round=best_round,
        )


class Perceptron(NetworkTrainer):
    """MLlib's perceptron with one hidden layer, fitted on `features`. Each round warm-starts from the previous one."""

    units = Setting("the number of hidden units", 100)
    steps_per_round = Setting(
        "L-BFGS steps in a round, each at least one pass over the rows", 3
    )
    first_steps = Setting(
        "steps in the first round, which must get random weights off their plateau", 25
    )

    @property
    def layers(self) -> list[Dense]:
        return [
            Dense("hidden", ["features"], self.settings.units, "sigmoid"),
            Dense("output", ["hidden"], 1),
        ]

    def _rounds(self, df: DataFrame) -> Iterator[_RoundResult]:
        settings = self.settings
        df = materialize(df.withColumn("features", array_to_vector(F.col("features"))))
        n_features = len(df.first().features)
        mlp = MultilayerPerceptronClassifier(
            layers=[n_features, settings.units, 2],
            maxIter=settings.first_steps,
            seed=settings.seed,
        )
        mlp.setRawPredictionCol("").setProbabilityCol("")
        is_correct = (F.col("prediction") == F.col("label")).cast("int")
        accuracy_aggs = F.avg(F.when(~F.col("held_out"), is_correct)), F.avg(
            F.when(F.col("held_out"), is_correct)
        )
        train = partial(mlp.fit, df.filter("NOT held_out"))
        model = train()
        while True:
            if model.summary().totalIterations < mlp.getMaxIter():
                log.warning(
                    "A round of the perceptron ended early: it has converged, or its line search has failed"
                )
            weights = model.weights
            accuracy_df = model.transform(df).agg(*accuracy_aggs)
            mlp.setInitialWeights(weights).setMaxIter(settings.steps_per_round)
            (accuracies,), model = run_concurrently(
                df.sparkSession, accuracy_df.collect, train
            )
            hidden, output = np.split(
                weights.toArray(), [(n_features + 1) * settings.units]
            )
            # The log-odds of class 1 are the difference of the two softmax inputs.
            yield _RoundResult(
                [hidden.reshape(-1, settings.units), np.diff(output.reshape(-1, 2))],
                *accuracies,
            )


class _NetworkArchitecture(Stage):
    layout = Setting("the fields of each layer, in order")

    @property
    def layers(self) -> list[Dense]:
        """The layers, in evaluation order. The last one has a single linear unit."""
        return [Dense(**fields) for fields in self.settings.layout]


class DenseNetwork(_NetworkArchitecture, NetworkTrainer):
    """An arbitrary graph of dense layers. Each round is one full pass that tries an L-BFGS step (Nocedal, 1980).

    The same pass computes the loss, the accuracies and the next gradient. A step that fails the sufficient decrease
    condition is rejected and retried at a smaller size in the next round (backtracking), so the loss never increases.
    """

    memory = Setting("how many earlier steps estimate the curvature", 20)

    @classmethod
    def of(cls, layers: list[Dense], **settings) -> "DenseNetwork":
        """Create a network from the given layers."""
        return cls(layout=list(map(asdict, layers)), **settings)

    def _rounds(self, df: DataFrame) -> Iterator[_RoundResult]:
        layers, blocks_df = self.layers, pack_blocks(df)
        initial_weights = self._initial_weights(unpack_arrays(blocks_df.first().block))
        offsets = np.cumsum([matrix.size for matrix in initial_weights])
        non_bias_masks = (
            np.arange(matrix.size) < matrix[:-1].size for matrix in initial_weights
        )
        l2_penalties = np.concatenate(
            [layer.l2 * mask for layer, mask in zip(layers, non_bias_masks)]
        )

        def evaluate(
            flat_weights: np.ndarray,
        ) -> tuple[float, np.ndarray, _RoundResult]:
            matrices = [
                part.reshape(matrix.shape)
                for part, matrix in zip(
                    np.split(flat_weights, offsets), initial_weights
                )
            ]
            sums = sum_over_blocks(
                blocks_df,
                partial(_compute_batch_stats, layers, matrices),
                (5 + len(flat_weights),),
            )
            (n_train, n_held_out), (n_train_correct, n_held_out_correct) = (
                sums[:4].reshape(2, 2).sum(axis=1),
                sums[1:4:2],
            )
            round_result = _RoundResult(
                matrices,
                float(n_train_correct / n_train),
                float(n_held_out_correct / n_held_out),
            )
            loss = sums[4] / n_train + _dot(l2_penalties, flat_weights**2)
            return (
                loss,
                sums[5:] / n_train + 2 * l2_penalties * flat_weights,
                round_result,
            )

        weights = np.concatenate(initial_weights, axis=None)
        history = deque(maxlen=self.settings.memory)
        loss, gradient, result = evaluate(weights)
        step = _compute_lbfgs_step(gradient, history)
        while True:
            trial_loss, trial_gradient, trial_result = evaluate(weights - step)
            if trial_loss <= loss - SUFFICIENT_DECREASE * _dot(gradient, step):
                if _dot(step, gradient - trial_gradient) > 1e-12:
                    history.append((step, gradient - trial_gradient))
                weights, loss, gradient, result = (
                    weights - step,
                    trial_loss,
                    trial_gradient,
                    trial_result,
                )
                step = _compute_lbfgs_step(gradient, history)
            else:
                step = step / 3
            yield result

    def _initial_weights(self, block: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Initialise weights with the Glorot uniform scheme (Glorot and Bengio, 2010) and biases with zeros."""
        rng = np.random.default_rng(self.settings.seed)
        weights = []
        widths = {
            name: column.shape[1]
            for name, column in zip(_input_columns(self.layers), block)
        }
        for layer in self.layers:
            fan_in, widths[layer.name] = (
                sum(widths[name] for name in layer.inputs),
                layer.units,
            )
            limit = math.sqrt(6 / (fan_in + layer.units))
            weights.append(
                np.vstack(
                    [
                        rng.uniform(-limit, limit, (fan_in, layer.units)),
                        np.zeros(layer.units),
                    ]
                )
            )
        return weights


class NetworkModel(_NetworkArchitecture, TableModel):
    """Adds a `probability` column for class 1. The model table stores one row of weights per layer."""

    rounds = Setting(
        "round number, both accuracies and whether it improved, for every round of training",
        (),
    )
    best_round = Setting("the round whose weights these are")

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        layers: list[Dense],
        weights: list[np.ndarray],
        **settings,
    ) -> "NetworkModel":
        """Create a model from the given layers and weights."""
        rows = [
            (layer_index, matrix.shape, matrix.ravel())
            for layer_index, matrix in enumerate(weights)
        ]
        weights_df = create_literal_df(
            spark, rows, "layer int, shape array<int>, entries array<double>"
        )
        return cls(weights_df.coalesce(1), layout=list(map(asdict, layers)), **settings)

    def weights(self) -> list[np.ndarray]:
        """Return the weight matrix of each layer."""
        return [
            np.reshape(row["entries"], row["shape"])
            for row in self.table.toArrow().sort_by("layer").to_pylist()
        ]

    def history(self) -> DataFrame:
        """Return one row per training round, with `restored` marking the round whose weights were kept."""
        rows = [
            (*entry, entry[0] == self.settings.best_round)
            for entry in self.settings.rounds
        ]
        schema = "round_no int, train_accuracy double, validation_accuracy double, improved boolean, restored boolean"
        return create_literal_df(self.table.sparkSession, rows, schema)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        layers = self.layers
        weights = self.weights()
        columns = _input_columns(self.layers)

        def predict_probability(*matrices: np.ndarray) -> np.ndarray:
            log_odds = forward_pass(layers, weights, dict(zip(columns, matrices)))[
                layers[-1].name
            ]
            # Round off floating-point noise, which depends on a row's position in the matrix products.
            return sigmoid(log_odds[:, 0]).round(11)

        return dataset.withColumn(
            "probability", map_matrices(predict_probability, "double", *columns)
        )


def _input_columns(layers: list[Dense]) -> list[str]:
    return sorted(
        {name for layer in layers for name in layer.inputs}
        - {layer.name for layer in layers}
    )


def _compute_lbfgs_step(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Run the L-BFGS two-loop recursion over past (step, gradient change) pairs. The first step has unit length."""
    if not history:
        return gradient / max(math.sqrt(_dot(gradient, gradient)), 1e-12)
    step, alphas = gradient.copy(), []
    for past_step, grad_delta in reversed(history):
        alphas.append(_dot(past_step, step) / _dot(past_step, grad_delta))
        step -= alphas[-1] * grad_delta
    past_step, grad_delta = history[-1]
    step *= _dot(past_step, grad_delta) / _dot(grad_delta, grad_delta)
    for (past_step, grad_delta), alpha in zip(history, reversed(alphas)):
        step += (
            alpha - _dot(grad_delta, step) / _dot(past_step, grad_delta)
        ) * past_step
    return step


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without `@`, whose BLAS threading overhead outweighs the work on such short vectors."""
    return np.einsum("i,i", left, right)


def _compute_batch_stats(
    layers: list[Dense], weights: list[np.ndarray], *columns: np.ndarray
) -> np.ndarray:
    """Return incorrect and correct counts for training and validation rows, then the training loss and gradients."""
    chunks = row_slices(len(columns[0]), ROWS_PER_CHUNK)
    return sum(
        _compute_chunk_stats(layers, weights, *(column[chunk] for column in columns))
        for chunk in chunks
    )


def _compute_chunk_stats(
    layers: list[Dense], weights: list[np.ndarray], *columns: np.ndarray
) -> np.ndarray:
    *inputs, labels, held_out = columns
    activations = forward_pass(
        layers, weights, dict(zip(_input_columns(layers), inputs))
    )
    log_odds = activations[layers[-1].name][:, 0]
    counts = np.bincount(2 * held_out + ((log_odds > 0) == labels), minlength=4)
    loss = (np.logaddexp(0, log_odds) - labels * log_odds)[~held_out].sum()
    train_activations = {
        name: values[~held_out] for name, values in activations.items()
    }
    return np.concatenate(
        [
            counts,
            loss,
            *compute_loss_gradients(
                layers, weights, train_activations, labels[~held_out]
            ),
        ],
        axis=None,
    )
