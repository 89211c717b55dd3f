"""Neural network architectures, and import and export of the branch network's weights as a table."""

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from reelwise.ml.layers import Dense
from reelwise.ml.network import DenseNetwork, NetworkModel, NetworkTrainer, Perceptron
from reelwise.plans.features import NUMERIC_FEATURES, get_feature_names
from reelwise.runtime import collect_at_most, create_literal_df
from reelwise.sources.schemas import TABLE_SCHEMAS, to_ddl

MAX_SAVED_WEIGHTS = 1_000_000

DENSE_LAYOUT = [
    Dense("hidden", ["features"], 100, "relu", l2=0.01),
    Dense("output", ["hidden"], 1),
]

# The `*_block` inputs are unscaled, and `features` holds only the four scaled numeric features.
BRANCH_LAYOUT = [
    Dense("category", ["genre_block", "language_block"], 5, "tanh"),
    Dense("text", ["overview_block", "keywords_block"], 100, "relu"),
    Dense("hidden", ["category", "text", "features"], 5, "tanh", l2=0.01),
    Dense("output", ["hidden"], 1),
]


def build_dense_trainer(solver: str) -> NetworkTrainer:
    """Build a trainer with one 100-unit hidden layer: a ReLU network for 'summed', or a perceptron for 'mllib'."""
    if solver not in ("summed", "mllib"):
        raise ValueError(f"The solver is 'summed' or 'mllib', not {solver!r}.")
    return DenseNetwork.of(DENSE_LAYOUT) if solver == "summed" else Perceptron()


def import_weights(weights_df: DataFrame, encoder: PipelineModel) -> NetworkModel:
    """Build a network from a `network_weights` table, to score rows transformed by `encoder`.

    Layer names and activations follow `BRANCH_LAYOUT`, but a unit may take input from any feature
    and any earlier layer. Weights of unknown inputs are ignored, and missing weights default to 0.
    """
    rows = collect_at_most(weights_df, MAX_SAVED_WEIGHTS, "network weights")
    if not any((layer, unit) == ("output", 1) for layer, unit, _, _ in rows):
        raise ValueError(
            "The saved network has no weight for unit 1 of the layer 'output'."
        )
    sources = {"features": NUMERIC_FEATURES, **get_feature_names(encoder)}
    layers, weights = [], []
    for template in BRANCH_LAYOUT:
        layer_weights = {
            (name, unit): weight
            for layer, unit, name, weight in rows
            if layer == template.name
        }
        units = (
            [1]
            if template.name == "output"
            else sorted({unit for _, unit in layer_weights})
        )
        inputs = [*(name for names in sources.values() for name in names), "bias"]
        matrix = np.array(
            [
                [layer_weights.get((name, unit), 0.0) for unit in units]
                for name in inputs
            ]
        )
        layers.append(
            Dense(template.name, list(sources), len(units), template.activation)
        )
        weights.append(matrix)
        sources[template.name] = [f"{template.name}_{unit}" for unit in units]
    return NetworkModel.of(weights_df.sparkSession, layers, weights)


def export_weights(network: NetworkModel, encoder: PipelineModel) -> DataFrame:
    """Convert a trained branch network to a `network_weights` table. This is the inverse of `import_weights`."""
    sources = {"features": NUMERIC_FEATURES, **get_feature_names(encoder)}
    rows = []
    for layer, matrix in zip(network.layers, network.weights()):
        inputs = [
            *(name for source in layer.inputs for name in sources[source]),
            "bias",
        ]
        entries = np.ndenumerate(matrix)
        rows += [
            (layer.name, unit + 1, inputs[input_idx], weight)
            for (input_idx, unit), weight in entries
        ]
        sources[layer.name] = [
            f"{layer.name}_{unit + 1}" for unit in range(layer.units)
        ]
    return create_literal_df(
        network.table.sparkSession, rows, to_ddl(TABLE_SCHEMAS["network_weights"])
    )
