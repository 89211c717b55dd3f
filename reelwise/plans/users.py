"""Aggregate ratings into one profile per user."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.lists import DELIMITER
from reelwise.functions.scalars import binarize
from reelwise.ml.encoders import CategoryEncoder
from reelwise.operators.entities import aggregate_entities
from reelwise.operators.hot_keys import skew_join
from reelwise.operators.relational import (
    column,
    deduplicate_column_names,
    weight_columns,
)
from reelwise.plans.catalogue import read_catalogue, segmentation_movies
from reelwise.runtime import run_concurrently, materialize
from reelwise.sources.tables import read_table

MOVIE_ATTRIBUTES = ["popularity", "year", "runtime", "vote_average"]
PROFILE_FEATURES = ["n", *(f"{attribute}_median" for attribute in MOVIE_ATTRIBUTES)]
LIKED_RATING_THRESHOLD = 7
MIN_INDICATOR_SHARE = 0.05


def read_movies_and_ratings(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Read the movies eligible for segmentation, and all ratings."""
    return segmentation_movies(read_catalogue(spark, folder)), read_table(
        spark, folder, "ratings"
    )


def with_indicators(movies: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Add a count per frequent genre and a flag per frequent language. Also return each indicator's column name."""
    genre_encoder = CategoryEncoder(
        input_col="genres", delimiter=DELIMITER, min_share=MIN_INDICATOR_SHARE
    )
    lang_encoder = CategoryEncoder(
        input_col="original_language", min_share=MIN_INDICATOR_SHARE, count_missing=True
    )
    models = run_concurrently(
        movies.sparkSession,
        lambda: genre_encoder.fit(movies),
        lambda: lang_encoder.fit(movies),
    )
    indicators: dict[str, Column] = {
        f"{prefix}_{label}": count
        for prefix, model in zip(["genre", "original_language"], models)
        for label, count in model.counts().items()
    }
    col_names = dict(zip(indicators, deduplicate_column_names(list(indicators))))
    return (
        movies.withColumns(
            {col_names[indicator]: count for indicator, count in indicators.items()}
        ),
        col_names,
    )


def join_ratings_to_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Join each rating to every catalogue row of its movie. Hot movie keys are split by user to reduce skew."""
    return skew_join(
        ratings, movies.withColumnRenamed("id", "movie_id"), "movie_id", ["user_id"]
    )


def join_ratings_with_likes(
    ratings: DataFrame, movies: DataFrame, indicator_cols: Mapping[str, str]
) -> DataFrame:
    """Apply `join_ratings_to_movies` with an added `liked` flag, and multiply the indicator columns by it."""
    flagged = ratings.withColumn(
        "liked", binarize(F.col("rating"), LIKED_RATING_THRESHOLD)
    )
    return weight_columns(
        join_ratings_to_movies(flagged, movies), list(indicator_cols.values()), "liked"
    )


def deduplicate_with_counts(movies: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate movies on `id`, `MOVIE_ATTRIBUTES` and `extra_cols`, recording each row count in `copies`.

    A rating counts once per catalogue row of its movie. Using `copies` as a weight avoids join fan-out on duplicates.
    """
    return movies.groupBy("id", *MOVIE_ATTRIBUTES, *map(column, extra_cols)).agg(
        F.count("*").alias("copies")
    )


def deduplicate_and_store(movies: DataFrame, *extra_cols: str) -> DataFrame:
    """Materialize the result of `deduplicate_with_counts`, since computing exact profiles takes several passes."""
    return materialize(deduplicate_with_counts(movies, *extra_cols))


def build_user_profiles(rated_movies: DataFrame, *sum_cols: str) -> DataFrame:
    """Compute each user's `PROFILE_FEATURES` and a `<column>_sum` for each of `sum_cols`, weighted by `copies`."""
    agg_spec = {attribute: ["median"] for attribute in MOVIE_ATTRIBUTES} | {
        name: ["sum"] for name in sum_cols
    }
    return aggregate_entities(rated_movies, "user_id", agg_spec, weight="copies")


def read_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the profiles of all users who rated an eligible movie."""
    movies, ratings = read_movies_and_ratings(spark, folder)
    return build_user_profiles(
        join_ratings_to_movies(ratings, deduplicate_and_store(movies))
    )


def read_extended_profiles(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, dict[str, str]]:
    """Return the profiles with each indicator summed over the user's liked movies, and each sum's column name."""
    movies, ratings = read_movies_and_ratings(spark, folder)
    movies, indicators = with_indicators(movies)
    rated_movies = join_ratings_with_likes(
        ratings, deduplicate_and_store(movies, *indicators.values()), indicators
    )
    sum_cols = {indicator: f"{name}_sum" for indicator, name in indicators.items()}
    return build_user_profiles(rated_movies, *indicators.values()), sum_cols
