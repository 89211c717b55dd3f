"""Jobs that train and score neural network classifiers.

Training holds out a validation set, stops early when validation accuracy plateaus and restores the
best weights. It saves the network with its encoders and reports the training history and test metrics.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.voting import predicted_class
from reelwise.ml.network import DenseNetwork, NetworkModel, NetworkTrainer
from reelwise.operators.metrics import binary_metrics
from reelwise.plans import features, networks
from reelwise.plans.catalogue import filter_test_rows, filter_train_rows
from reelwise.runtime import run_concurrently, resolve_output_folder, materialize
from reelwise.sources.csv_files import write_reports
from reelwise.sources.models import save_model
from reelwise.sources.tables import read_table, write_table


def train_dense_network(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    solver: str = "summed",
) -> DataFrame:
    """Train a network with one hidden layer of 100 units on the movie features, and score the cohort."""
    cohort, encoding = features.encode_cohort(spark, input_dir)
    trainer = networks.build_dense_trainer(solver)
    return _train_and_score(
        trainer,
        cohort,
        encoding,
        resolve_output_folder(spark, output_dir),
        "dense_network",
    )[0]


def network_early_stopping(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    solver: str = "summed",
) -> DataFrame:
    """Train the dense network, save it with its best weights as `dense_network`, and return the training history."""
    cohort, encoding = features.encode_cohort(spark, input_dir)
    model = networks.build_dense_trainer(solver).fit(filter_train_rows(cohort))
    save_model(
        [*encoding.stages, model],
        resolve_output_folder(spark, output_dir),
        "dense_network",
    )
    return model.history()


def train_branch_network(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a network with separate branches for categorical, text and numeric features, and score the cohort.

    Also writes the weights to `branch_network_weights`, in the format that `score_saved_network` reads.
    """
    folder = resolve_output_folder(spark, output_dir)
    cohort, encoding = features.encode_cohort(spark, input_dir, scale_blocks=False)
    scores, model = _train_and_score(
        DenseNetwork.of(networks.BRANCH_LAYOUT),
        cohort,
        encoding,
        folder,
        "branch_network",
    )
    write_table(
        networks.export_weights(model, encoding), folder, "branch_network_weights"
    )
    return scores


def score_saved_network(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score the cohort with the branch network loaded from the `network_weights` table."""
    cohort, encoding = features.encode_cohort(spark, input_dir, scale_blocks=False)
    model = networks.import_weights(
        read_table(spark, input_dir, "network_weights"), encoding
    )
    return _predict(model, cohort).drop("split", "label")


def _train_and_score(
    trainer: NetworkTrainer,
    cohort: DataFrame,
    encoding: PipelineModel,
    folder: str,
    name: str,
) -> tuple[DataFrame, NetworkModel]:
    cohort = materialize(cohort)
    model = trainer.fit(filter_train_rows(cohort))

    def score_and_report() -> DataFrame:
        scores = write_table(_predict(model, cohort), folder, f"{name}_scores")
        reports = {
            f"{name}_metrics": binary_metrics(filter_test_rows(scores), []),
            f"{name}_history": model.history(),
        }
        write_reports(folder, **reports)
        return scores

    scores, _ = run_concurrently(
        cohort.sparkSession,
        score_and_report,
        lambda: save_model([*encoding.stages, model], folder, name),
    )
    return scores, model


def _predict(model: NetworkModel, cohort: DataFrame) -> DataFrame:
    prediction = predicted_class(F.col("probability")).alias("prediction")
    return model.transform(cohort).select(
        "row_id", "split", "label", "probability", prediction
    )
