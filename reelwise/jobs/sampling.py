"""Jobs that build the modelling cohort and reproducible samples, splits, folds and bootstrap resamples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.hashing import SEED
from reelwise.functions.lists import count_occurrences
from reelwise.operators import sampling
from reelwise.operators.group_tests import compare_tables
from reelwise.operators.relational import nans_to_nulls
from reelwise.plans import users
from reelwise.plans.catalogue import (
    TEST_FRACTION,
    filter_test_rows,
    read_cohort,
    filter_train_rows,
)
from reelwise.plans.features import NUMERIC_FEATURES
from reelwise.runtime import prepare_lookup_table
from reelwise.sources.tables import read_table


def training_cohort(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select the movies eligible for modelling, label them good or bad, and apply the shared 70/30 train/test split."""
    feature_columns = [
        "genres",
        "original_language",
        "overview",
        *NUMERIC_FEATURES,
        "tagline",
        "keywords",
    ]
    return read_cohort(spark, input_dir).select(
        "row_id", "id", *feature_columns, "class_name", "label", "split"
    )


def split_distribution_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Test the numeric features and vote average for distribution shift between the train and test sets."""
    cohort = read_cohort(spark, input_dir)
    return compare_tables(
        filter_train_rows(cohort),
        filter_test_rows(cohort),
        [*NUMERIC_FEATURES, "vote_average"],
    )


def sample_ratings(
    spark: SparkSession, input_dir: str, fraction: float = 0.01, seed: int = SEED
) -> DataFrame:
    """Draw a reproducible sample of the ratings for quick experiments."""
    return sampling.sample_fraction(
        nans_to_nulls(read_table(spark, input_dir, "ratings")), fraction, seed
    )


def sample_user_profiles(
    spark: SparkSession, input_dir: str, size: int = 5_000, seed: int = SEED
) -> DataFrame:
    """Draw a reproducible, fixed-size sample of user profiles for methods too expensive to run on all users."""
    movies, ratings = users.read_movies_and_ratings(spark, input_dir)
    joined_df = users.join_ratings_to_movies(
        ratings, users.deduplicate_and_store(movies)
    )
    # Sample users first so that only their ratings are shuffled.
    sampled_users = prepare_lookup_table(
        sampling.sample_exactly(
            joined_df.select("user_id").distinct(), "user_id", size, seed
        )
    )
    return users.build_user_profiles(
        joined_df.join(sampled_users, "user_id", "left_semi")
    )


def exact_size_split(
    spark: SparkSession,
    input_dir: str,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Randomly split the cohort into train and test sets of exact sizes."""
    return sampling.exact_split(
        read_cohort(spark, input_dir).select("row_id", "label"),
        "row_id",
        test_share,
        seed,
    )


def stratified_folds(spark: SparkSession, input_dir: str, folds: int = 3) -> DataFrame:
    """Assign the training rows to deterministic folds, stratified by label."""
    train = filter_train_rows(read_cohort(spark, input_dir)).select("row_id", "label")
    return sampling.assign_stratified_folds(train, "row_id", "label", folds)


def bootstrap_draws(
    spark: SparkSession, input_dir: str, replicates: int = 1_250, seed: int = 0
) -> DataFrame:
    """Draw bootstrap resamples of the cohort and count how often each row is out-of-bag."""
    draws = sampling.bootstrap_counts(
        read_cohort(spark, input_dir), "row_id", replicates, seed
    )
    return draws.withColumn("n_out_of_bag", count_occurrences(F.col("draws"), 0))
