"""Parse ingested files of five-star ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.scalars import nan_to_null
from reelwise.sources.feather import unpack_feather

RATING_FILE_COLUMNS = {
    "user_id": "bigint",
    "movie_id": "bigint",
    "stars": "double",
    "epoch_seconds": "bigint",
}
POINTS_PER_STAR = 2


def parse_rating_files(files: DataFrame) -> DataFrame:
    """Return all records, with `rating` on a ten-point scale. A non-null `reason` marks an unreadable file."""
    records = unpack_feather(
        files.drop("exported_at"), "feather_bytes", RATING_FILE_COLUMNS
    )
    return records.withColumn(
        "rating", POINTS_PER_STAR * nan_to_null(F.col("stars"))
    ).drop("stars")


def get_quarantined_files(records: DataFrame) -> DataFrame:
    """Return the unreadable files in the output of `parse_rating_files`."""
    return records.filter(F.isnotnull("reason")).select(
        "file_id", "file_name", "reason"
    )
