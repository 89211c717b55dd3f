"""Jobs that ingest raw files and exports into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.scalars import strict_date
from reelwise.operators.relational import nans_to_nulls
from reelwise.plans.catalogue import (
    to_snapshot_records,
    get_quarantined_records,
    read_catalogue,
)
from reelwise.plans.rating_files import parse_rating_files, get_quarantined_files
from reelwise.runtime import resolve_output_folder, materialize, repartition_if_small
from reelwise.sources.archives import infer_types, unpack_archives
from reelwise.sources.csv_files import LINE_SEPARATOR, read_csv, write_csv
from reelwise.sources.deliveries import read_ingest_files
from reelwise.sources.schemas import SNAPSHOT_COLUMNS
from reelwise.sources.tables import validate_table_schema, read_table, write_tables


def ingest_catalogue_archives(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load zipped CSV exports of the catalogue and quarantine malformed input.

    Writes valid records to `archive_snapshot`. Unreadable archives, and records with the wrong
    field count or non-numeric values in numeric columns, go to `archive_quarantine` with a reason.
    """
    records = materialize(
        to_snapshot_records(read_ingest_files(spark, input_dir, "movie_archives"))
    )
    snapshot, _ = write_tables(
        resolve_output_folder(spark, output_dir),
        archive_snapshot=records.filter(F.isnull("reason")).select(
            "archive_id", "record_no", *SNAPSHOT_COLUMNS
        ),
        archive_quarantine=get_quarantined_records(records),
    )
    return snapshot


def infer_archive_types(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer each column's type in the zipped exports and count the values that fail to parse as numbers."""
    archives = read_ingest_files(spark, input_dir, "movie_archives").select("zip_bytes")
    return infer_types(unpack_archives(archives, "zip_bytes"))


def catalogue_snapshot(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the catalogue with release dates split into date parts and NaN replaced by null.

    Other jobs fall back to `catalogue_snapshot` when their input folder has no `movies` table.
    Dates that fail to parse are written to `unreadable_release_dates`.
    """
    validate_table_schema(spark, input_dir, "movies", unneeded=("title",))
    dates = (
        read_table(spark, input_dir, "movies")
        .select("row_id", "id", "release_date")
        .dropna(subset="release_date")
    )
    snapshot, _ = write_tables(
        resolve_output_folder(spark, output_dir),
        catalogue_snapshot=nans_to_nulls(read_catalogue(spark, input_dir)),
        unreadable_release_dates=dates.filter(
            strict_date(F.col("release_date")).isNull()
        ),
    )
    return snapshot


def import_rating_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load Feather files of five-star ratings into one table, rescaled to the ten-point scale.

    Writes valid rows to `imported_ratings` and lists unreadable files in `rating_file_quarantine`.
    """
    parsed_df = materialize(
        parse_rating_files(read_ingest_files(spark, input_dir, "rating_files"))
    )
    valid_df = parsed_df.filter(F.isnull("reason"))
    ratings, _ = write_tables(
        resolve_output_folder(spark, output_dir),
        imported_ratings=valid_df.select(
            "file_id", "row_no", "user_id", "movie_id", "rating", "epoch_seconds"
        ),
        rating_file_quarantine=get_quarantined_files(parsed_df),
    )
    return ratings


def catalogue_csv_roundtrip(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the catalogue to CSV files with headers and read it back, preserving multiline text.

    Empty strings and NaN are read back as null; all other values are unchanged.
    """
    movies = nans_to_nulls(read_table(spark, input_dir, "movies"))
    export_path = write_csv(
        repartition_if_small(movies),
        resolve_output_folder(spark, output_dir),
        "catalogue_export",
    )
    return read_csv(spark, export_path, movies.schema, LINE_SEPARATOR)
