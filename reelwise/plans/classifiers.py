"""Logistic regression, random forest and k-NN classifiers, their hyperparameters and their majority-vote ensemble.

Each `<model>_scores` function fits named variants on `train_df` and returns `row_id`, `variant` and the
`probability` of class 1 for each row of `scoring_df`.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.scalars import decode_label
from reelwise.functions.voting import majority_vote, predicted_class
from reelwise.ml.forest import Forest, ForestParams
from reelwise.ml.logistic import LogisticModel, fit_penalties
from reelwise.operators.metrics import (
    METRICS,
    accuracy_by_split,
    binary_metrics,
    confusion_matrix,
)
from reelwise.operators.neighbours import (
    VoteConfig,
    find_nearest_neighbours,
    compute_vote_shares,
)
from reelwise.operators.relational import stack, union_all
from reelwise.plans.catalogue import CLASSES, filter_test_rows, filter_train_rows
from reelwise.plans.features import filter_encodable_requests, encode_cohort
from reelwise.runtime import run_concurrently, create_literal_df, materialize
from reelwise.sources.csv_files import write_reports
from reelwise.sources.models import load_model, save_model
from reelwise.sources.schemas import TABLE_SCHEMAS
from reelwise.sources.tables import has_table, read_table, write_table

MOVIE_CLASSIFIER = "movie_classifier"
MODELS = ["logistic", "forest", "knn"]
SETTINGS_SCHEMAS = {
    "logistic": "c double",
    "forest": "trees int, criterion string, max_depth int, min_split int, min_leaf int",
    "knn": "k int, p int, weighting string",
}


@dataclass(frozen=True)
class Hyperparameters:
    """Hyperparameters for all three classifiers."""

    c: float = 1.0
    forest: ForestParams = ForestParams()
    knn: VoteConfig = VoteConfig()


TUNED_PARAMS = Hyperparameters(
    c=3.456888,
    forest=ForestParams(trees=200, max_depth=50, min_split=4),
    knn=VoteConfig(50, weighting="distance"),
)
PARAM_PRESETS = {"default": Hyperparameters(), "tuned": TUNED_PARAMS}
TUNED_EMBEDDING_PARAMS = replace(TUNED_PARAMS, c=8.29724)


def write_best_params(
    spark: SparkSession,
    folder: str,
    feature_set: str,
    model: str,
    params: Mapping[str, Any],
) -> None:
    """Write a search's best hyperparameters for `read_best_params`. Other feature sets are unaffected."""
    params_df = create_literal_df(
        spark, [tuple(params.values())], SETTINGS_SCHEMAS[model]
    )
    write_table(params_df, folder, _best_params_table_name(feature_set, model))


def read_best_params(
    spark: SparkSession, folder: str | None, feature_set: str, fallback: Hyperparameters
) -> Hyperparameters:
    """Read the best hyperparameters for a feature set, using `fallback` for any model that has none stored."""
    if folder is None:
        return fallback
    tuned_models = [
        model
        for model in MODELS
        if has_table(spark, folder, _best_params_table_name(feature_set, model))
    ]
    best_params = {
        model: read_table(spark, folder, _best_params_table_name(feature_set, model))
        .first()
        .asDict()
        for model in tuned_models
    }
    if not best_params:
        raise FileNotFoundError(
            f"No tuning job has stored winning settings for {feature_set} features in {folder}."
        )
    return Hyperparameters(
        c=best_params["logistic"]["c"] if "logistic" in best_params else fallback.c,
        forest=replace(fallback.forest, **best_params.get("forest", {})),
        knn=replace(fallback.knn, **best_params.get("knn", {})),
    )


def logistic_scores(
    train_df: DataFrame, scoring_df: DataFrame, c_values: Mapping[str, float]
) -> DataFrame:
    """Fit and score one logistic regression per C value, sharing passes over the data."""
    return logistic_probabilities(
        scoring_df,
        dict(zip(c_values, fit_penalties(train_df, list(c_values.values())))),
    )


def logistic_probabilities(
    scoring_df: DataFrame, models: Mapping[str, LogisticModel]
) -> DataFrame:
    """Score rows with already fitted models, returning the same schema as `logistic_scores`."""
    probabilities = {name: model.probability() for name, model in models.items()}
    return scoring_df.select("row_id", stack(probabilities, "variant", "probability"))


def forest_scores(
    train_df: DataFrame,
    scoring_df: DataFrame,
    variants: Mapping[str, ForestParams],
    **forest_kwargs: Any,
) -> DataFrame:
    """Fit and score random forests, sharing trees where possible. `forest_kwargs` are passed to `Forest.of`."""
    return Forest.of(variants, **forest_kwargs).fit(train_df).probabilities(scoring_df)


def knn_scores(
    train_df: DataFrame,
    scoring_df: DataFrame,
    variants: Mapping[str, VoteConfig],
    recall: float = 1.0,
) -> DataFrame:
    """Score rows with k-NN, reusing one neighbour search per distance metric for every k and weighting."""

    def score(p: int) -> DataFrame:
        metric_variants = {
            name: config for name, config in variants.items() if config.p == p
        }
        k = max(config.k for config in metric_variants.values())
        neighbours = find_nearest_neighbours(
            scoring_df,
            train_df.select("row_id", "label", "features"),
            "row_id",
            k,
            p,
            recall,
        )
        return compute_vote_shares(neighbours, "row_id", metric_variants)

    minkowski_orders = {config.p for config in variants.values()}
    return union_all(
        run_concurrently(
            train_df.sparkSession, *(partial(score, p) for p in minkowski_orders)
        )
    )


def ensemble_scores(
    train_df: DataFrame,
    scoring_df: DataFrame,
    param_sets: Mapping[str, Hyperparameters],
    knn_recall: float,
    forest_max_rows: int | None,
) -> DataFrame:
    """Return `split`, `label` and each model's probability as `<model>_score`, per row and parameter set (`tuning`)."""
    scores = run_concurrently(
        train_df.sparkSession,
        lambda: logistic_scores(
            train_df,
            scoring_df,
            {name: params.c for name, params in param_sets.items()},
        ),
        lambda: forest_scores(
            train_df,
            scoring_df,
            {name: params.forest for name, params in param_sets.items()},
            max_rows=forest_max_rows,
        ),
        lambda: knn_scores(
            train_df,
            scoring_df,
            {name: params.knn for name, params in param_sets.items()},
            knn_recall,
        ),
    )
    pivoted = pivot_model_scores(scores, ["row_id", "variant"]).withColumnRenamed(
        "variant", "tuning"
    )
    return scoring_df.select("row_id", "split", "label").join(pivoted, "row_id")


def pivot_model_scores(scores: Sequence[DataFrame], by: Sequence[str]) -> DataFrame:
    """Pivot scores, given in `MODELS` order, to one row per `by` key with a `<model>_score` column per model."""
    stacked = union_all(
        [df.withColumn("model", F.lit(model)) for model, df in zip(MODELS, scores)]
    )
    return stacked.groupBy(*by).agg(
        *(
            F.max(F.when(F.col("model") == model, F.col("probability"))).alias(
                f"{model}_score"
            )
            for model in MODELS
        )
    )


def train_and_report(
    cohort: DataFrame,
    param_sets: Mapping[str, Hyperparameters],
    knn_recall: float,
    forest_max_rows: int | None,
    folder: str,
    feature_set: str,
) -> tuple[DataFrame, DataFrame]:
    """Train the ensemble and return test metrics and train/test accuracy per parameter set and model.

    Writes both results to `folder`, along with the test predictions and their confusion matrices.
    """
    by = ["tuning", "model"]
    scores = materialize(
        ensemble_scores(
            filter_train_rows(cohort), cohort, param_sets, knn_recall, forest_max_rows
        )
    )
    predictions = unpivot_predictions(scores)
    metrics = materialize(
        with_test_sizes(binary_metrics(filter_test_rows(predictions), by))
    )
    metrics = metrics.select(*by, "n_test", "n_positive", "tp", "fp", *METRICS)
    write_table(
        with_predictions(filter_test_rows(scores)),
        folder,
        f"{feature_set}_test_predictions",
    )
    reports = {
        f"{name}_metrics": metrics.filter(F.col("tuning") == name)
        for name in param_sets
    }
    reports["split_accuracy"] = accuracy_by_split(predictions, by)
    reports["confusion_matrices"] = confusion_matrix(filter_test_rows(predictions), by)
    write_reports(
        folder, **{f"{feature_set}_{name}": report for name, report in reports.items()}
    )
    return metrics, reports["split_accuracy"]


def with_test_sizes(metrics: DataFrame) -> DataFrame:
    """Add `n_test` and `n_positive` to test set metrics."""
    return metrics.withColumns(
        {"n_test": F.col("n"), "n_positive": F.col("tp") + F.col("fn")}
    )


def with_predictions(scores: DataFrame) -> DataFrame:
    """Add each model's predicted class as a column named after the model, and the majority class as `vote`."""
    predictions = scores.withColumns(
        {model: predicted_class(F.col(f"{model}_score")) for model in MODELS}
    )
    return predictions.withColumn("vote", majority_vote(*map(F.col, MODELS)))


def unpivot_predictions(scores: DataFrame) -> DataFrame:
    """Unpivot each row of `scores` to one row per `model` with its `prediction`, including the majority vote."""
    by_model = stack(
        {model: F.col(model) for model in [*MODELS, "vote"]}, "model", "prediction"
    )
    return with_predictions(scores).select(*scores.columns, by_model)


def from_score_log(score_log: DataFrame) -> DataFrame:
    """Rename score log columns to match the output of `ensemble_scores`."""
    return score_log.withColumnsRenamed({"actual": "label", "split_name": "split"})


def to_score_log(scores: DataFrame, run_id: int) -> DataFrame:
    """Convert materialized `ensemble_scores` output with a `feature_set` column to the `score_log` table schema."""
    log_columns = {
        "entry_id": F.monotonically_increasing_id(),
        "run_id": F.lit(run_id),
        "actual": F.col("label"),
    }
    log_columns |= {
        "split_name": F.col("split"),
        "logged_at": F.convert_timezone(None, F.lit("UTC"), F.localtimestamp()),
    }
    return scores.withColumns(log_columns).select(
        *(F.col(name).cast(dtype) for name, dtype in TABLE_SCHEMAS["score_log"].items())
    )


def train_and_reload(
    spark: SparkSession,
    input_dir: str,
    model_dir: str,
    params_dir: str | None,
    forest_max_rows: int | None,
) -> tuple[PipelineModel, DataFrame]:
    """Fit and save the `MOVIE_CLASSIFIER`, write its accuracy report, and return the reloaded model and the report.

    Accuracy is computed with the reloaded forest, so its trees are already on the executors for later scoring.
    """
    encoded, feature_pipeline = encode_cohort(spark, input_dir)
    cohort = materialize(encoded)
    forest_params = read_best_params(spark, params_dir, "tfidf", TUNED_PARAMS).forest
    forest = Forest.of({"tuned": forest_params}, max_rows=forest_max_rows).fit(
        filter_train_rows(cohort)
    )
    save_model([*feature_pipeline.stages, forest], model_dir, MOVIE_CLASSIFIER)
    loaded_model = load_model(spark, model_dir, MOVIE_CLASSIFIER)
    predictions = (
        loaded_model.stages[-1]
        .transform(cohort)
        .withColumn("prediction", predicted_class(F.col("probability")))
    )
    accuracy = materialize(accuracy_by_split(predictions, []))
    write_reports(model_dir, movie_classifier_accuracy=accuracy)
    return loaded_model, accuracy


def classify_requests(requests: DataFrame, classifier: PipelineModel) -> DataFrame:
    """Predict the class and probabilities of each distinct movie request. `scored` is false if a required field is missing."""
    scored = classifier.transform(filter_encodable_requests(requests))
    scores = scored.select(
        F.col("row_id").alias("request_id"), F.col("probability").alias("p_malo")
    )
    p_malo = F.col("p_malo")
    return requests.join(scores, "request_id", "left").select(
        "request_id",
        p_malo.isNotNull().alias("scored"),
        decode_label(predicted_class(p_malo), CLASSES).alias("class_name"),
        (1 - p_malo).alias("p_buena"),
        "p_malo",
    )


def _best_params_table_name(feature_set: str, model: str) -> str:
    return f"best_{feature_set}_{model}_settings"
