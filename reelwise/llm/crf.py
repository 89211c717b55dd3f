"""A linear-chain conditional random field (Lafferty et al. 2001) over tokens with few distinct types.

A token's emission score for a label is the sum of the feature weights of its own type and its neighbours' types.
Label 0 is the background label, which is assumed before the first and after the last token of every sequence.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from reelwise.matrices import row_slices

CONTEXT_OFFSETS = (-2, -1, 0, 1, 2)
# L2 penalty multiplier per context offset. With little training data, a token's own features should dominate.
CONTEXT_PENALTIES = np.array([30, 10, 1, 10, 30])[:, None, None]
TRANSITION_PENALTY = 100
CONTEXT_PADDING = max(map(abs, CONTEXT_OFFSETS))


@dataclass(frozen=True)
class TokenSequences:
    """Concatenated token sequences: each token's type, each sequence's length, and each type's feature names."""

    types: np.ndarray
    lengths: np.ndarray
    features: Sequence[Sequence[str]]

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the types with every sequence surrounded by a padding type, and the tokens' positions in that array."""
        positions = np.arange(len(self.types)) + CONTEXT_PADDING * (
            1 + np.repeat(np.arange(len(self.lengths)), self.lengths)
        )
        types = np.full(
            len(self.types) + CONTEXT_PADDING * (len(self.lengths) + 1),
            len(self.features),
            np.int32,
        )
        types[positions] = self.types
        return types, positions


@dataclass(frozen=True)
class ChainCrf:
    """CRF with weights by (context offset, feature, label) and transitions by (label, next label).

    Feature id 0 is reserved for unknown features.
    """

    feature_ids: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        sequences: TokenSequences,
        labels: np.ndarray,
        n_labels: int,
        steps: int = 80,
        penalty: float = 0.02,
    ) -> "ChainCrf":
        """Maximise the L2-regularised log-likelihood of the labels with `steps` full-batch Adam updates."""
        names = sorted(
            {name for type_features in sequences.features for name in type_features}
            | {"edge"}
        )
        weights = np.zeros((len(CONTEXT_OFFSETS), len(names) + 1, n_labels))
        transitions = np.zeros((n_labels, n_labels))
        model = cls(
            {name: feature_id for feature_id, name in enumerate(names, start=1)},
            weights,
            transitions,
        )
        features, (types, positions) = (
            model._feature_matrix(sequences),
            sequences.spaced(),
        )
        padded_labels = np.zeros(len(types), np.int64)
        padded_labels[positions] = labels
        observed_counts = np.zeros_like(transitions)
        np.add.at(observed_counts, (padded_labels[:-1], padded_labels[1:]), 1)

        moments = [
            (np.zeros_like(params), np.zeros_like(params))
            for params in (weights, transitions)
        ]
        for step in range(1, steps + 1):
            emissions = _compute_emissions(
                model._type_scores(features), types, positions
            )
            residuals, expected_counts = compute_marginals(
                emissions, sequences.lengths, transitions
            )
            residuals[np.arange(len(labels)), labels] -= 1
            # Transitions within the padding between sequences are always background to background.
            expected_counts[0, 0] += observed_counts.sum() - expected_counts.sum()
            type_grads = [
                _sum_by_group(types[positions + offset], residuals, len(features))
                for offset in CONTEXT_OFFSETS
            ]
            feature_grads = [
                _sum_by_group(
                    features.ravel(), x.repeat(features.shape[1], 0), len(names) + 1
                )
                for x in type_grads
            ]
            gradients = (
                np.array(feature_grads) + penalty * CONTEXT_PENALTIES * weights,
                expected_counts
                - observed_counts
                + penalty * TRANSITION_PENALTY * transitions,
            )
            for params, gradient, (first_moment, second_moment) in zip(
                (weights, transitions), gradients, moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.1 * (gradient**2 - second_moment)
                params -= (
                    0.25
                    * (1 - step / (steps + 1))
                    * first_moment
                    / np.sqrt(second_moment * (1 - 0.9**step) + 1e-4)
                )
            weights[:, 0] = 0
        return model

    def decode(self, sequences: TokenSequences) -> np.ndarray:
        """Return each token's label on the most likely path.

        If the background score beats every other label by more than transitions can offset, the best path must
        use it. Such tokens split the sequences into short ambiguous segments, and Viterbi runs only on those.
        """
        type_scores, (types, positions) = (
            self._type_scores(self._feature_matrix(sequences)),
            sequences.spaced(),
        )
        transitions = self.transitions
        max_gain = (transitions - transitions[:, :1]).max(axis=0) + (
            transitions - transitions[:1]
        ).max(axis=1)
        margins = (
            type_scores - type_scores[:, :, :1] + max_gain / len(CONTEXT_OFFSETS)
        )[:, :, 1:].astype(np.float32)
        is_ambiguous = np.zeros(len(positions), bool)
        for rows in row_slices(len(positions), 2**12):
            is_ambiguous[rows][
                np.flatnonzero(
                    _compute_emissions(margins, types, positions[rows]) > -1e-3
                )
                // margins.shape[2]
            ] = True

        labels = np.zeros(len(positions), np.int64)
        positions = positions[is_ambiguous]
        lengths = np.diff(
            np.flatnonzero(np.diff(positions, prepend=-CONTEXT_PADDING) > 1),
            append=len(positions),
        )
        labels[is_ambiguous] = viterbi(
            _compute_emissions(type_scores.astype(np.float32), types, positions),
            lengths,
            transitions,
        )
        return labels

    def _feature_matrix(self, sequences: TokenSequences) -> np.ndarray:
        rows = [
            [self.feature_ids.get(name, 0) for name in type_features]
            for type_features in [*sequences.features, ["edge"]]
        ]
        width = max(map(len, rows))
        return np.array([row + [0] * (width - len(row)) for row in rows])

    def _type_scores(self, features: np.ndarray) -> np.ndarray:
        return sum(self.weights.take(column, axis=1) for column in features.T)


def get_timestep_indices(lengths: np.ndarray) -> list[np.ndarray]:
    """Return the token indices at each timestep of a batch of concatenated sequences.

    Sequences are sorted longest first, so those still active are always a prefix of the previous timestep's.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    n_active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return [starts[:n] + step for step, n in enumerate(n_active.tolist())]


def viterbi(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode the highest-scoring labels for a batch of sequences, given emission scores by (token, label)."""
    timesteps = get_timestep_indices(lengths)
    best_scores = np.empty(emissions.shape)
    for step, indices in enumerate(timesteps):
        incoming_scores = (
            (best_scores[indices - 1, :, None] + transitions).max(axis=1)
            if step
            else transitions[0]
        )
        best_scores[indices] = incoming_scores + emissions[indices]
    labels = np.empty(len(emissions), np.int64)
    next_labels = np.zeros(len(lengths), np.int64)
    for indices in reversed(timesteps):
        active = slice(len(indices))
        labels[indices] = next_labels[active] = (
            best_scores[indices] + transitions.T[next_labels[active]]
        ).argmax(axis=1)
    return labels


def compute_marginals(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward to get each token's label probabilities and the expected count of each transition."""
    timesteps = get_timestep_indices(lengths)
    exp_transitions = np.exp(transitions)
    exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    forward = np.tile(exp_transitions[0], (len(exp_emissions), 1))
    backward = np.tile(exp_transitions[:, 0], (len(exp_emissions), 1))
    for indices in timesteps[1:]:
        forward[indices] = (
            _normalise_rows(forward[indices - 1] * exp_emissions[indices - 1])
            @ exp_transitions
        )
    for indices in reversed(timesteps[1:]):
        backward[indices - 1] = (
            _normalise_rows(backward[indices] * exp_emissions[indices])
            @ exp_transitions.T
        )
    probabilities = _normalise_rows(forward * exp_emissions * backward)

    ends = np.cumsum(lengths)[lengths > 0]
    prev_forward = np.roll(_normalise_rows(forward * exp_emissions), 1, axis=0)
    prev_forward[timesteps[0]] = np.eye(len(exp_transitions))[0]
    expected_counts = prev_forward.T @ (probabilities / forward) * exp_transitions
    expected_counts[:, 0] += probabilities[ends - 1].sum(axis=0)
    return probabilities, expected_counts


def _compute_emissions(
    type_scores: np.ndarray, types: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    return sum(
        scores.take(types[positions + offset], axis=0)
        for scores, offset in zip(type_scores, CONTEXT_OFFSETS)
    )


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)


def _sum_by_group(groups: np.ndarray, rows: np.ndarray, n_groups: int) -> np.ndarray:
    return np.column_stack([np.bincount(groups, column, n_groups) for column in rows.T])
