"""Jobs that build user profiles and affinities from ratings and movies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.lists import split_list
from reelwise.operators.entities import sketch_medians
from reelwise.operators.relational import column, stack
from reelwise.plans import users
from reelwise.plans.catalogue import read_catalogue, segmentation_movies
from reelwise.plans.users import MOVIE_ATTRIBUTES
from reelwise.runtime import resolve_output_folder
from reelwise.sources.tables import write_table


def encode_segmentation_movies(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode genre counts and language flags for each movie eligible for segmentation, grouping rare categories.

    Writes `segmentation_movies` with one column per indicator, and returns one row per movie and indicator.
    """
    movies, indicators = users.with_indicators(
        segmentation_movies(read_catalogue(spark, input_dir))
    )
    wide_df = movies.select(
        "row_id", "id", *MOVIE_ATTRIBUTES, *map(column, indicators.values())
    )
    saved_df = write_table(
        wide_df, resolve_output_folder(spark, output_dir), "segmentation_movies"
    )
    unpivot_expr = stack(
        {indicator: column(name) for indicator, name in indicators.items()},
        "indicator",
        "n",
    )
    return saved_df.select("row_id", "id", unpivot_expr).select(
        "row_id", "indicator", "id", "n"
    )


def rated_movies(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the base table for user profiles by joining ratings to movies and adding a `liked` flag.

    The saved `rated_movies` table also includes every genre and language indicator, multiplied by the flag.
    """
    movies, ratings = users.read_movies_and_ratings(spark, input_dir)
    movies, indicators = users.with_indicators(
        movies.withColumn("n_genres", F.array_size(split_list(F.col("genres"))))
    )
    joined_df = users.join_ratings_with_likes(ratings, movies, indicators)
    joined_df = joined_df.withColumn("liked_genres", F.col("liked") * F.col("n_genres"))
    columns = [
        "user_id",
        "movie_id",
        "row_id",
        "liked",
        *MOVIE_ATTRIBUTES,
        "liked_genres",
    ]
    wide_df = joined_df.select(*columns, *map(column, indicators.values()))
    return write_table(
        wide_df, resolve_output_folder(spark, output_dir), "rated_movies"
    ).select(*columns)


def user_profiles(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each user's count of rated movies and the exact medians of those movies' attributes to `user_profiles`."""
    return write_table(
        users.read_profiles(spark, input_dir),
        resolve_output_folder(spark, output_dir),
        "user_profiles",
    )


def approx_user_profiles(
    spark: SparkSession, input_dir: str, accuracy: int = 1_000
) -> DataFrame:
    """Build the user profiles from a single join of the ratings, estimating medians with quantile sketches."""
    movies, ratings = users.read_movies_and_ratings(spark, input_dir)
    movies = users.deduplicate_with_counts(movies)
    max_copies = movies.agg(F.max("copies")).first()[0] or 1
    joined_df = users.join_ratings_to_movies(ratings, movies)
    return sketch_medians(
        joined_df, "user_id", MOVIE_ATTRIBUTES, "copies", max_copies, accuracy
    )


def user_affinities(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each user's liked movies per main genre and language.

    Writes `extended_user_profiles`, with these counts as columns alongside the five profile features.
    """
    profiles, sum_columns = users.read_extended_profiles(spark, input_dir)
    saved_df = write_table(
        profiles, resolve_output_folder(spark, output_dir), "extended_user_profiles"
    )
    unpivot_expr = stack(
        {indicator: column(name) for indicator, name in sum_columns.items()},
        "indicator",
        "liked_sum",
    )
    return saved_df.select("user_id", unpivot_expr)
