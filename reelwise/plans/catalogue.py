"""Movie catalogue loading and the eligibility rules for segmentation and classification."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.scalars import encode_label, bin_with_labels
from reelwise.operators.relational import is_complete, split_date
from reelwise.operators.sampling import hash_split
from reelwise.sources.archives import cast_records, unpack_archives
from reelwise.sources.schemas import MOVIE_COLUMNS
from reelwise.sources.tables import has_table, read_table

NUMERIC_COLUMNS = [
    "popularity",
    "budget",
    "revenue",
    "runtime",
    "vote_average",
    "vote_count",
    "year",
    "month",
    "day",
]
CATEGORY_COLUMNS = ["genres", "original_language", "status"]
TEXT_COLUMNS = ["overview", "tagline", "keywords"]
IMAGE_COLUMNS = ["poster_path", "backdrop_path"]

GOOD, BAD = "Buena", "Malo"
CLASSES = [GOOD, BAD]
# A vote average up to and including the middle edge is labelled BAD; anything above it is GOOD.
VOTE_BIN_EDGES = [0, 6.5, 10]
TEST_FRACTION = 0.3
# Ordering columns for deduplicating movies, by priority. Catalogue rows have only `row_id`, so archive records take precedence.
RECORD_PRECEDENCE = {
    "exported_at": "timestamp_ntz",
    "archive_id": "bigint",
    "record_no": "int",
    "row_id": "bigint",
}


def read_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `movies` table with `year`, `month` and `day` added, falling back to `catalogue_snapshot`.

    NaN values are left as stored so that numeric filters can still be pushed down to the scan.
    """
    if not has_table(spark, folder, "movies") and has_table(
        spark, folder, "catalogue_snapshot"
    ):
        return read_table(spark, folder, "catalogue_snapshot")
    return split_date(read_table(spark, folder, "movies"), "release_date").drop("title")


def is_segmentation_eligible(catalogue: DataFrame) -> Column:
    """Return a predicate for movies usable in user profiles: those with genres, runtime, year and a positive vote."""
    return is_complete(
        catalogue, required=["genres", "runtime", "year"], positive=["vote_average"]
    )


def is_classification_eligible(catalogue: DataFrame) -> Column:
    """Return a predicate for segmentation-eligible movies with an overview, a positive budget and an in-range vote."""
    is_vote_in_range = F.col("vote_average") <= VOTE_BIN_EDGES[-1]
    return (
        is_complete(catalogue, required=["overview"], positive=["budget"])
        & is_vote_in_range
        & is_segmentation_eligible(catalogue)
    )


def segmentation_movies(catalogue: DataFrame) -> DataFrame:
    """Return the movies eligible for user profiles, filling missing popularity with 0."""
    return catalogue.filter(is_segmentation_eligible(catalogue)).fillna(
        {"popularity": 0.0}
    )


def build_modelling_cohort(catalogue: DataFrame) -> DataFrame:
    """Return the movies to classify, with `class_name`, its alphabetical index `label` and the shared `split`."""
    labelled = (
        catalogue.filter(is_classification_eligible(catalogue))
        .withColumn(
            "class_name",
            bin_with_labels(F.col("vote_average"), VOTE_BIN_EDGES, [BAD, GOOD]),
        )
        .withColumn("label", encode_label(F.col("class_name"), CLASSES))
    )
    return hash_split(labelled, "row_id", TEST_FRACTION)


def read_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Read the catalogue in `folder` and build its modelling cohort."""
    return build_modelling_cohort(read_catalogue(spark, folder))


def filter_train_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.filter(F.col("split") == "train")


def filter_test_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return df.filter(F.col("split") == "test")


def parse_archive_records(archives: DataFrame) -> DataFrame:
    """Unpack the archives and cast all records to the `movies` schema. Those with a `reason` should be quarantined."""
    return cast_records(
        unpack_archives(archives, "zip_bytes"), MOVIE_COLUMNS, required=["id"]
    )


def to_snapshot_records(archives: DataFrame) -> DataFrame:
    """Parse the archive records and convert them to the snapshot schema."""
    return split_date(parse_archive_records(archives), "release_date").drop("title")


def get_quarantined_records(records: DataFrame) -> DataFrame:
    """The unreadable archives and rejected records among `delivered_records`, with their raw fields."""
    return records.filter(F.isnotnull("reason")).select(
        "archive_id", "file_name", "record_no", "reason", "fields"
    )
