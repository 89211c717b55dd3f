"""Ingest delivered files into the tables that the analysis jobs read."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.scalars import binarize
from reelwise.operators.entities import aggregate_entities
from reelwise.operators.ranking import top_k
from reelwise.operators.relational import nans_to_nulls
from reelwise.plans import catalogue, rating_files, users
from reelwise.runtime import run_concurrently, resolve_output_folder, materialize
from reelwise.sources.deliveries import read_ingest_files
from reelwise.sources.schemas import MOVIE_COLUMNS, TABLE_SCHEMAS
from reelwise.sources.tables import read_table, write_table, write_tables

# Inclusive bounds of the years 1 to 9999, in Unix epoch seconds.
EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def profiles_from_deliveries(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge delivered archives and rating files into the catalogue and ratings, then build user profiles.

    Writes `movies`, deduplicated to the latest record per id, and `ratings`, so the output directory can be used
    as input to the analysis jobs. Unparseable input goes to `archive_quarantine` and `rating_file_quarantine`.
    The `user_profiles` output also includes each user's counts of delivered and liked ratings.
    """
    folder = resolve_output_folder(spark, output_dir)
    if folder == str(input_dir).rstrip("/"):
        raise ValueError(
            "The output and input folders must differ, or a rerun would add the deliveries twice."
        )
    parsed_movies, parsed_ratings = run_concurrently(
        spark,
        lambda: materialize(
            catalogue.parse_archive_records(
                read_ingest_files(spark, input_dir, "movie_archives")
            )
        ),
        lambda: materialize(
            rating_files.parse_rating_files(
                read_ingest_files(spark, input_dir, "rating_files")
            )
        ),
    )
    ratings, *_ = write_tables(
        folder,
        ratings=_merge_ratings(
            read_table(spark, input_dir, "ratings"),
            parsed_ratings.filter(F.isnull("reason")),
        ),
        movies=_get_latest_records(
            read_table(spark, input_dir, "movies"),
            parsed_movies.filter(F.isnull("reason")),
        ),
        archive_quarantine=catalogue.get_quarantined_records(parsed_movies),
        rating_file_quarantine=rating_files.get_quarantined_files(parsed_ratings),
    )

    flags = {
        "delivered": F.isnotnull("file_id").cast("int"),
        "liked": binarize(F.col("rating"), users.LIKED_RATING_THRESHOLD),
    }
    movies = catalogue.segmentation_movies(
        catalogue.read_catalogue(spark, folder)
    ).select("id", *users.MOVIE_ATTRIBUTES)
    agg_spec = dict.fromkeys(flags, ["sum"]) | dict.fromkeys(
        users.MOVIE_ATTRIBUTES, ["median"]
    )
    profiles = aggregate_entities(
        users.join_ratings_to_movies(ratings.withColumns(flags), movies),
        "user_id",
        agg_spec,
    )
    renamed = profiles.withColumnsRenamed(
        {f"{flag}_sum": f"n_{flag}" for flag in flags}
    )
    return write_table(renamed, folder, "user_profiles")


def _get_latest_records(movies: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest record per id, reusing the id as `row_id` to keep the train/test split stable across deliveries."""
    versions = nans_to_nulls(movies).unionByName(updates, allowMissingColumns=True)
    latest = top_k(
        versions, [F.desc(name) for name in catalogue.RECORD_PRECEDENCE], 1, ["id"]
    )
    return latest.select(F.col("id").alias("row_id"), *MOVIE_COLUMNS)


def _merge_ratings(ratings: DataFrame, new_ratings: DataFrame) -> DataFrame:
    """Append `new_ratings` to `ratings`, adding a trailing `file_id` column that identifies their source file."""
    timestamped = new_ratings.withColumn(
        "rated_at", _epoch_to_timestamp(F.col("epoch_seconds"))
    ).select(*TABLE_SCHEMAS["ratings"], "file_id")
    return nans_to_nulls(ratings).unionByName(timestamped, allowMissingColumns=True)


def _epoch_to_timestamp(seconds: Column) -> Column:
    elapsed = F.when(seconds.between(*EPOCH_RANGE), seconds) * F.expr(
        "INTERVAL 1 SECOND"
    )
    return F.expr("TIMESTAMP_NTZ '1970-01-01'") + elapsed
