"""A quality classifier trained on pairwise preferences using the Bradley-Terry model.

A document's strength is linear in its text features, and the probability that one document is preferred to
another is the logistic function of their strength difference. Preferences only determine relative strength, so the
threshold between high and low quality is set at a quantile of the strengths across the corpus.

All rows are scored, including duplicates and rows with a null id. All signals are 0 for a null or empty
text, and long texts are not truncated. Other columns are ignored. Empty input returns no rows.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwise.llm.frames import store
from reelwise.llm.signals import compute_ratios, compute_text_counts
from reelwise.matrices import sigmoid, to_matrix

MAX_STRENGTH = 100.0
STRENGTH_STEP = 0.01
MAX_NEWTON_STEPS = 200


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return materialized (doc_id, features) rows, with features derived only from the text."""
    counts = F.col("counts")
    signals = list(compute_ratios(counts).values())
    length_features = [F.log1p(counts["n_words"]), 1 / (1 + counts["n_words"])]
    features = F.array(
        *map(F.log1p, signals),
        *(F.log1p(F.sqrt(signal)) for signal in signals),
        *length_features,
    )
    counts_df = docs.select("doc_id", compute_text_counts("text").alias("counts"))
    return store(counts_df.select("doc_id", features.alias("features")))


def build_preference_pairs(
    labels: DataFrame, max_per_class: int = 25_000, pairs_per_doc: int = 4
) -> DataFrame:
    """Return (winner_id, loser_id) pairs that prefer documents with label 1 to documents with label 0.

    Uses a hash sample of at most `max_per_class` documents per class. Each is paired at least `pairs_per_doc` times
    with documents of the other class, avoiding a cross join. Rows with a null id or any other label are skipped.
    """
    sort_keys = F.xxhash64("doc_id"), "doc_id"

    def sample_with_row_numbers(label: int) -> DataFrame:
        doc_ids = (
            labels.filter(F.col("doc_id").isNotNull() & (F.col("label") == label))
            .select("doc_id")
            .distinct()
        )
        sample = doc_ids.orderBy(*sort_keys).limit(max_per_class)
        return store(
            sample.select(
                "doc_id", F.row_number().over(Window.orderBy(*sort_keys)).alias("seat")
            )
        )

    winners = sample_with_row_numbers(1).toDF("winner_id", "winner_seat")
    losers = sample_with_row_numbers(0).toDF("loser_id", "loser_seat")
    n_winners = max(1, winners.count())
    n_losers = max(1, losers.count())
    pairs_per_round = max(n_winners, n_losers)
    pair_index = F.col("id") % pairs_per_round
    round_index = F.floor(F.col("id") / pairs_per_round)
    index_pairs = labels.sparkSession.range(pairs_per_round * pairs_per_doc).select(
        (pair_index % n_winners + 1).alias("winner_seat"),
        ((pair_index + round_index) % n_losers + 1).alias("loser_seat"),
    )
    pairs = index_pairs.join(F.broadcast(winners), "winner_seat").join(
        F.broadcast(losers), "loser_seat"
    )
    return pairs.select("winner_id", "loser_id")


@dataclass(frozen=True)
class BradleyTerry:
    """A Bradley-Terry model with one weight per feature. With no weights, all documents have equal strength."""

    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        preferences: DataFrame,
        max_pairs: int = 100_000,
        penalty: float = 1e-4,
    ) -> "BradleyTerry":
        """Minimise the logistic loss on the feature differences of a hash sample of at most `max_pairs` pairs.

        Pairs with a document missing from `features` are skipped. For a duplicate doc_id, the features that sort first are used.
        """
        id_cols = ["winner_id", "loser_id"]
        pairs = store(
            preferences.select(id_cols)
            .dropna()
            .orderBy(F.xxhash64(*id_cols), *id_cols)
            .limit(max_pairs)
        )
        doc_ids = pairs.select(F.explode(F.array(*id_cols)).alias("doc_id"))
        doc_features = (
            features.join(F.broadcast(doc_ids), "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(F.min("features"))
        )
        differences = (
            pairs.join(doc_features.toDF("winner_id", "winner"), "winner_id")
            .join(doc_features.toDF("loser_id", "loser"), "loser_id")
            .select(F.zip_with("winner", "loser", lambda winner, loser: winner - loser))
            .toArrow()
        )
        return cls(
            tuple(_fit_logistic_regression(to_matrix(differences[0]), penalty).tolist())
            if len(differences)
            else ()
        )

    def strength(self, features: Column | str = "features") -> Column:
        """Return each document's strength, clipped to [-MAX_STRENGTH, MAX_STRENGTH]."""
        weighted_sum = sum(
            (
                weight * F.get(features, index)
                for index, weight in enumerate(self.weights)
            ),
            F.lit(0.0),
        )
        return F.least(
            F.greatest(weighted_sum, F.lit(-MAX_STRENGTH)), F.lit(MAX_STRENGTH)
        )


@dataclass(frozen=True)
class StrengthDistribution:
    """A histogram of strengths with bin width `STRENGTH_STEP`. Its size is independent of the corpus size."""

    counts: np.ndarray

    @classmethod
    def of(
        cls, df: DataFrame, strength: Column | str = "strength"
    ) -> "StrengthDistribution":
        """Build the histogram from all rows of `df`."""
        bin_counts_df = (
            df.select(strength)
            .toDF("x")
            .groupBy(F.floor((F.col("x") + MAX_STRENGTH) / STRENGTH_STEP))
            .count()
        )
        counts = np.zeros(round(2 * MAX_STRENGTH / STRENGTH_STEP) + 1, np.int64)
        for bin_index, count in bin_counts_df.collect():
            counts[bin_index] = count
        return cls(counts)

    def cutoff(self, quantile: float) -> float:
        """Return the strength threshold at `quantile`, midway between adjacent rows. Ties stay above the threshold."""
        cumulative_counts = self._rows_below()
        candidate_edges = np.flatnonzero(
            cumulative_counts
            == cumulative_counts[
                cumulative_counts <= quantile * cumulative_counts[-1] + 1e-6
            ].max()
        )
        return float(candidate_edges.mean() * STRENGTH_STEP - MAX_STRENGTH)

    def separating_share(
        self, positives: "StrengthDistribution", negatives: "StrengthDistribution"
    ) -> float:
        """Return the fraction of rows below the threshold that misclassifies the fewest labelled rows."""
        if not negatives.counts.any():
            return 0.0
        errors = positives._rows_below() - negatives._rows_below()
        best_edges = np.flatnonzero(errors == errors.min())
        return float(
            self._rows_below()[best_edges[(len(best_edges) - 1) // 2]]
            / self.counts.sum()
        )

    def _rows_below(self) -> np.ndarray:
        return np.append(0, np.cumsum(self.counts))


def quality_score(
    strength: Column, cutoff: float, score_at_cutoff: float = 0.5
) -> Column:
    """Return the probability of being preferred to a reference document, chosen so `cutoff` scores `score_at_cutoff`."""
    return 1 / (1 + F.exp(cutoff - strength + math.log(1 / score_at_cutoff - 1)))


def _fit_logistic_regression(differences: np.ndarray, penalty: float) -> np.ndarray:
    scale = np.sqrt(np.square(differences).mean(axis=0)).clip(min=0.05)
    scaled = differences / scale
    weights = np.zeros(len(scale))
    for _ in range(MAX_NEWTON_STEPS):
        error_probs = sigmoid(-scaled @ weights)
        gradient = penalty * weights - error_probs @ scaled / len(scaled)
        hessian = (scaled.T * (error_probs * (1 - error_probs))) @ scaled / len(
            scaled
        ) + penalty * np.eye(len(scale))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.linalg.norm(step))
        if gradient @ step < 1e-12:
            return weights / scale
    raise RuntimeError(
        f"The fit did not converge in {MAX_NEWTON_STEPS} steps. Raise the penalty."
    )
