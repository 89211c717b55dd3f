"""Binary classification metrics, computed for any number of models in one aggregation.

Predictions are rows with a `label` and a `prediction`, each 0 or 1. The positive class is 1.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.operators.ranking import with_running_totals
from reelwise.operators.relational import is_complete, with_group_aggregates
from reelwise.operators.summaries import (
    QUARTILES,
    box_summary,
    describe,
    cumulative_distribution,
    histogram,
    value_counts,
)
from reelwise.runtime import materialize

METRICS = ("accuracy", "precision", "recall", "auc")
REPORT_DECIMALS = 5
INTERVAL = {"ci_lower": 0.025, "median": 0.5, "ci_upper": 0.975}

_CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def confusion_counts(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count `tp`, `fp`, `fn` and `tn` per group, over rows with a valid label and a non-null prediction.

    Also supports streaming DataFrames.
    """
    label = F.col("label")
    prediction = F.col("prediction")
    valid_df = predictions.filter(label.isin(0, 1) & prediction.isNotNull())
    outcomes = {
        name: (label == y_true) & (prediction == y_pred)
        for name, (y_true, y_pred) in _CONFUSION_CELLS.items()
    }
    return valid_df.groupBy(*by).agg(
        *(F.count_if(outcome).alias(name) for name, outcome in outcomes.items())
    )


def with_metrics(counts: DataFrame) -> DataFrame:
    """Add `n` and the `METRICS` columns to the output of `confusion_counts`. Undefined metrics are null.

    For hard predictions, ROC AUC equals the mean recall of the two classes (balanced accuracy).
    """
    tp, fp, fn, tn = map(F.col, _CONFUSION_CELLS)
    recall = F.try_divide(tp, tp + fn)
    return counts.withColumns(
        {
            "n": tp + fp + fn + tn,
            "accuracy": F.try_divide(tp + tn, tp + fp + fn + tn),
            "precision": F.try_divide(tp, tp + fp),
            "recall": recall,
            "auc": (recall + F.try_divide(tn, tn + fp)) / 2,
        }
    )


def reported_metrics() -> dict[str, Column]:
    """Return the `METRICS` column expressions for reports, with all except AUC rounded."""
    return {
        name: F.col(name) if name == "auc" else F.round(name, REPORT_DECIMALS)
        for name in METRICS
    }


def binary_metrics(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion counts and metrics per group."""
    return with_metrics(confusion_counts(predictions, by))


def confusion_matrix(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's confusion matrix as one row per `actual` class, with prediction and error counts."""
    matrix_rows = F.array(
        *(
            F.struct(
                F.lit(actual).alias("actual"),
                F.col(pred_0_col).alias("predicted_0"),
                F.col(pred_1_col).alias("predicted_1"),
                (F.col(pred_0_col) + F.col(pred_1_col)).alias("support"),
                F.col(error_col).alias("errors"),
                F.try_divide(error_col, F.col(pred_0_col) + F.col(pred_1_col)).alias(
                    "error_rate"
                ),
            )
            for actual, pred_0_col, pred_1_col, error_col in [
                (0, "tn", "fp", "fp"),
                (1, "fn", "tp", "fn"),
            ]
        )
    )
    total_errors = (F.col("fp") + F.col("fn")).alias("total_errors")
    return confusion_counts(predictions, by).select(
        *by, F.inline(matrix_rows), total_errors
    )


def accuracy_by_split(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's row count and accuracy, with `split` pivoted into 'train' and 'test' columns."""
    splits = ["train", "test"]
    metrics = binary_metrics(
        predictions.filter(F.col("split").isin(splits)), [*by, "split"]
    )
    row_counts = [
        F.sum(F.when(F.col("split") == name, F.col("n")).otherwise(0)).alias(
            f"n_{name}"
        )
        for name in splits
    ]
    accuracies = [
        F.max(F.when(F.col("split") == name, F.col("accuracy"))).alias(
            f"{name}_accuracy"
        )
        for name in splits
    ]
    return metrics.groupBy(*by).agg(*row_counts, *accuracies)


def roc_curve(scores: DataFrame, score_col: str, by: Sequence[str]) -> DataFrame:
    """Compute `fpr` and `tpr` at every distinct score, and the exact `auc` with ties counted as half."""
    label = F.col("label")
    counts = (
        scores.filter(label.isin(0, 1) & is_complete(scores, [score_col]))
        .groupBy(*by, F.col(score_col).alias("threshold"))
        .agg(
            F.count_if(label == 1).alias("ones"), F.count_if(label == 0).alias("zeros")
        )
    )
    cumulative = with_running_totals(
        counts, by, [F.desc("threshold")], ["ones", "zeros"]
    )
    positives = F.col("ones")
    negatives = F.col("zeros")
    trapezoid_area = F.try_divide(negatives, "zeros_total") * F.try_divide(
        F.col("ones_before") + positives / 2, "ones_total"
    )
    return with_group_aggregates(cumulative, by, auc=F.sum(trapezoid_area)).select(
        *by,
        "threshold",
        F.try_divide(F.col("zeros_before") + negatives, "zeros_total").alias("fpr"),
        F.try_divide(F.col("ones_before") + positives, "ones_total").alias("tpr"),
        "auc",
    )


def percentile_interval(runs: DataFrame, metric: str, by: Sequence[str]) -> DataFrame:
    """Compute the mean, spread and 95% percentile interval of a metric over resampled runs."""
    summary = describe(cumulative_distribution(runs, [metric], by), by, INTERVAL)
    return summary.withColumnRenamed("n", "n_runs").drop("variable")


def interval_box_summary(runs: DataFrame, metric: str, by: Sequence[str]) -> DataFrame:
    """Compute box plot statistics of a metric over resampled runs, with whiskers spanning the central 95%."""
    box_stats = box_summary(
        cumulative_distribution(runs, [metric], by),
        by,
        (INTERVAL["ci_lower"], INTERVAL["ci_upper"]),
    )
    return box_stats.select(
        *by,
        F.col("n").alias("n_runs"),
        *QUARTILES,
        "whisker_lo",
        "whisker_hi",
        "n_outliers",
    )


def metric_histograms(
    runs: DataFrame, metric: str, by: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute a histogram of a metric over resampled runs for each group."""
    return histogram(materialize(value_counts(runs, [metric], by)), by, bins).drop(
        "variable"
    )
