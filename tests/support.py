"""Helpers for building small test inputs and comparing results with DuckDB."""

import io
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from reelwise.sources.schemas import TABLE_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def run_sql(sql: str, folder: str | Path) -> pa.Table:
    """Run a DuckDB query with the tables in `folder` registered as views."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(folder) / f"{table_name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order. NaN is distinct from null."""
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    assert [column.null_count for column in actual.columns] == [
        column.null_count for column in expected.columns
    ]
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual),
        _to_sorted_pandas(expected),
        rtol=tolerance,
        atol=tolerance,
    )


def append_input_file(
    folder: Path, table_name: str, rows: Sequence[Mapping] | pa.Table
) -> None:
    """Append rows to an input table as a new Parquet file. Columns missing from a row are null."""
    schema = pa.schema(
        {
            column: ARROW_TYPES[data_type]
            for column, data_type in TABLE_SCHEMAS[table_name].items()
        }
    )
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = (
        rows if isinstance(rows, pa.Table) else pa.Table.from_pylist(list(rows), schema)
    )
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    )


def latest_version_path(path: Path) -> Path:
    """Return the latest version directory under `path`, or `path` itself if it is unversioned."""
    return max(path.glob("version-*"), default=path)


def read_input(folder: str | Path, table_name: str) -> pa.Table:
    """Read the latest version of a Parquet table as an Arrow table."""
    return pq.read_table(latest_version_path(Path(folder) / f"{table_name}.parquet"))


def copy_tables(source_dir: str | Path, target_dir: Path, *table_names: str) -> None:
    """Copy input tables to another directory."""
    for table_name in table_names:
        append_input_file(target_dir, table_name, read_input(source_dir, table_name))


def read_report(folder: Path, report_name: str) -> pd.DataFrame:
    """Read a CSV report with pandas, as a downstream user would."""
    return pd.concat(
        map(
            pd.read_csv,
            latest_version_path(folder / f"{report_name}.csv").glob("part-*.csv"),
        ),
        ignore_index=True,
    )


def make_movie(row_id: int, **overrides) -> dict:
    """Build a synthetic catalogue row whose defaults pass every filter, then apply `overrides`."""
    defaults = {
        "id": row_id,
        "genres": "Drama",
        "original_language": "en",
        "overview": "quiet harbour town",
        "popularity": 1.0,
        "release_date": "2001-02-03",
        "budget": 1e6,
        "runtime": 90.0,
        "vote_average": 7.0,
    }
    return {"row_id": row_id, **defaults, **overrides}


def zip_csv(csv_text: str | bytes) -> bytes:
    """Return the bytes of a ZIP archive containing a single CSV file."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
        zip_file.writestr("export.csv", csv_text)
    return buffer.getvalue()


def archive(archive_id: int, csv_text: str | bytes | None, day: int = 1) -> dict:
    """Build a synthetic archive row containing the zipped CSV text."""
    zip_bytes = None if csv_text is None else zip_csv(csv_text)
    return {
        "archive_id": archive_id,
        "file_name": "a.zip",
        "exported_at": datetime(2021, 1, day),
        "zip_bytes": zip_bytes,
    }


def create_points_df(
    spark: SparkSession, features: np.ndarray, **columns: np.ndarray
) -> DataFrame:
    """Create a three-partition DataFrame with one row per feature vector and a sequential `row_id`."""
    table = pa.table(
        {
            "row_id": np.arange(len(features)),
            "features": list(np.asarray(features, float)),
            **columns,
        }
    )
    return spark.createDataFrame(table).repartition(3)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted by all columns."""
    return [tuple(row) for row in df.orderBy(*range(1, len(df.columns) + 1)).collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    pdf = table.to_pandas()
    list_cols = [field.name for field in table.schema if pa.types.is_list(field.type)]
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    sort_cols = [
        name for name in pdf.columns if name not in list_cols + float_cols
    ] + float_cols
    return pdf.sort_values(sort_cols).reset_index(drop=True)
