"""Forward pass and backpropagation for dense layers that may branch. Spark sums the per-batch gradients."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from reelwise.matrices import sigmoid

# Maps each name to (activation, derivative). The derivative takes the activation's output.
ACTIVATIONS = {
    "linear": (lambda x: x, lambda y: 1),
    "relu": (lambda x: np.maximum(x, 0), lambda y: y > 0),
    "tanh": (np.tanh, lambda y: 1 - y * y),
    "sigmoid": (sigmoid, lambda y: y * (1 - y)),
}


@dataclass(frozen=True)
class Dense:
    """A fully connected layer over the concatenation of its `inputs`, which name array columns or earlier layers.

    The weights form one matrix, with a row per input feature and a final bias row. The `l2` penalty excludes biases.
    """

    name: str
    inputs: list[str]
    units: int
    activation: str = "linear"
    l2: float = 0.0


def forward_pass(
    layers: Sequence[Dense],
    weights: Sequence[np.ndarray],
    columns: Mapping[str, np.ndarray],
) -> dict:
    """Return the input columns and the output of every layer, keyed by name."""
    outputs = dict(columns)
    for layer, matrix in zip(layers, weights):
        activate, _ = ACTIVATIONS[layer.activation]
        outputs[layer.name] = activate(
            np.hstack([outputs[name] for name in layer.inputs]) @ matrix[:-1]
            + matrix[-1]
        )
    return outputs


def compute_loss_gradients(
    layers: Sequence[Dense],
    weights: Sequence[np.ndarray],
    outputs: Mapping[str, np.ndarray],
    labels: np.ndarray,
) -> list[np.ndarray]:
    """Return each layer's gradient of the summed logistic loss.

    `outputs` is the result of `forward_pass`, and the last layer must produce logits.
    """
    output_grads = {
        layers[-1].name: sigmoid(outputs[layers[-1].name]) - labels[:, None]
    }
    gradients = []
    layer_names = {layer.name for layer in layers}
    for layer, matrix in zip(reversed(layers), reversed(weights)):
        _, derivative = ACTIVATIONS[layer.activation]
        delta, inputs = output_grads[layer.name] * derivative(outputs[layer.name]), [
            outputs[name] for name in layer.inputs
        ]
        gradients.insert(
            0, np.vstack([*(x.T @ delta for x in inputs), delta.sum(axis=0)])
        )
        for name, input_weights in zip(
            layer.inputs, np.split(matrix, np.cumsum([x.shape[1] for x in inputs]))
        ):
            if name in layer_names:
                output_grads[name] = output_grads.get(name, 0) + delta @ input_weights.T
    return gradients
