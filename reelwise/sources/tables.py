"""Read and write named Parquet tables. One job's output directory can be another job's input directory."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelwise.runtime import run_concurrently
from reelwise.sources.folders import (
    VERSION_PREFIX,
    get_current_version,
    exists,
    write_success_marker,
    next_version_path,
)
from reelwise.sources.schemas import TABLE_SCHEMAS, to_ddl


class SchemaError(ValueError):
    """Raised when a stored table is missing a declared column or has a type mismatch."""


def table_path(folder: str, name: str) -> str:
    """Return the path of table `name`: a Parquet file, a directory of Parquet files, or a directory of versions."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether table `name` exists in `folder`."""
    return exists(spark, table_path(folder, name))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, using its current version if versioned. Input tables are read with their declared schema."""
    reader = (
        spark.read.schema(to_ddl(TABLE_SCHEMAS[name]))
        if name in TABLE_SCHEMAS
        else spark.read
    )
    return reader.parquet(resolve_table_path(spark, folder, name))


def validate_table_schema(
    spark: SparkSession, folder: str, name: str, unneeded: tuple[str, ...] = ()
) -> None:
    """Raise a `SchemaError` listing all missing or mistyped columns, ignoring those in `unneeded`."""
    actual_types = dict(
        spark.read.parquet(resolve_table_path(spark, folder, name)).dtypes
    )
    errors = [
        (
            f"{column} is {actual_types[column]}, expected {dtype}"
            if column in actual_types
            else f"{column} is absent"
        )
        for column, dtype in TABLE_SCHEMAS[name].items()
        if actual_types.get(column) != dtype and column not in unneeded
    ]
    if errors:
        raise SchemaError(f"Table {name} cannot be read: {'; '.join(errors)}.")


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write `df` as a new version of table `name` and return a DataFrame that reads it back."""
    return df.sparkSession.read.schema(df.schema).parquet(
        write_version(df, table_path(folder, name))
    )


def write_tables(folder: str, **tables: DataFrame) -> list[DataFrame]:
    """Write several tables concurrently with `write_table`, using each keyword as the table name."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark, *(partial(write_table, df, folder, name) for name, df in tables.items())
    )


def write_version(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), page_rows: int = 20_000
) -> str:
    """Write `df` as zstd-compressed Parquet to the next version of `path` and return the version directory."""
    version_path = next_version_path(df.sparkSession, path)
    writer = df.write.option("parquet.page.row.count.limit", page_rows)
    writer.parquet(version_path, partitionBy=list(partition_by), compression="zstd")
    write_success_marker(df.sparkSession, version_path)
    return version_path


def resolve_table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path of a table's current version, or the table path itself if it is unversioned."""
    path = table_path(folder, name)
    if not exists(spark, f"{path}/{VERSION_PREFIX}*"):
        return path
    if version_path := get_current_version(spark, path):
        return version_path
    raise FileNotFoundError(f"No write of {path} has finished.")
