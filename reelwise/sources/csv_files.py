"""Read and write UTF-8 CSV tables and reports with a header row, preserving multiline text."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelwise.runtime import run_concurrently
from reelwise.sources.folders import write_success_marker, next_version_path

# Quotes are escaped by doubling, and backslashes are literal characters.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
LINE_SEPARATOR = "\n"


def write_csv(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> str:
    """Write `df` as a new version of the CSV table `name`, and return that version's path.

    Empty strings and nulls are both written as empty fields.
    """
    path = next_version_path(df.sparkSession, f"{folder}/{name}.csv")
    df.write.options(**CSV_OPTIONS, lineSep=LINE_SEPARATOR, emptyValue="").partitionBy(
        *partition_by
    ).csv(path)
    write_success_marker(df.sparkSession, path)
    return path


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    line_sep: str | None = None,
) -> DataFrame:
    """Read CSV files. Fields may contain line breaks, so a single file cannot be split across tasks.

    By default, each file's line ending is detected and normalized to a line feed, even inside quoted fields.
    Pass `line_sep` (`LINE_SEPARATOR` for `write_csv` output) to preserve field contents exactly.
    Without a schema, types are inferred at the cost of an extra pass. The read fails on a malformed
    record or a header that does not match the schema.
    """
    options = {
        **CSV_OPTIONS,
        "multiLine": True,
        "mode": "FAILFAST",
        "enforceSchema": False,
    }
    return spark.read.options(**options).csv(
        path, schema=schema, inferSchema=schema is None, lineSep=line_sep
    )


def write_reports(folder: str, **reports: DataFrame) -> None:
    """Write human-readable CSV reports concurrently, using each keyword as the table name."""
    spark = next(iter(reports.values())).sparkSession
    run_concurrently(
        spark, *(partial(write_csv, df, folder, name) for name, df in reports.items())
    )
