"""Parse Feather (Arrow IPC) files, matching columns by position."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelwise.sources.deliveries import UnreadableFileError, unpack_files
from reelwise.sources.schemas import to_ddl


def unpack_feather(
    files: DataFrame, content_col: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Return one row per record, with a 1-based `row_no`, the declared columns and the other columns of `files`.

    Numeric columns may be stored in any type that casts losslessly. A file that is corrupt or does not
    match `column_types` produces a single row with the error in `reason`.
    """
    expected_schema = to_arrow_schema(StructType.fromDDL(to_ddl(column_types)))

    def read_batches(data: bytes) -> Iterator[list[pa.Array]]:
        try:
            reader, start_row = pa.ipc.open_file(pa.BufferReader(data)), 1
            _check_columns(reader.schema, expected_schema)
            for batch in map(reader.get_batch, range(reader.num_record_batches)):
                batch.validate(full=True)
                row_numbers = pa.array(
                    np.arange(start_row, start_row + batch.num_rows, dtype=np.int32)
                )
                yield [
                    row_numbers,
                    *batch.rename_columns(expected_schema.names)
                    .cast(expected_schema)
                    .columns,
                ]
                start_row += batch.num_rows
        except (pa.ArrowException, OSError, ValueError) as error:
            raise UnreadableFileError(f"unreadable Feather file: {error}") from error

    return unpack_files(
        files, content_col, read_batches, f"row_no int, {to_ddl(column_types)}"
    )


def _check_columns(actual_schema: pa.Schema, expected_schema: pa.Schema) -> None:
    if len(actual_schema) != len(expected_schema):
        raise UnreadableFileError(
            f"{len(actual_schema)} columns, expected {len(expected_schema)}"
        )
    for actual, expected in zip(actual_schema, expected_schema):
        if actual.type != expected.type and not (
            _is_numeric_type(actual.type) and _is_numeric_type(expected.type)
        ):
            raise UnreadableFileError(
                f"{expected.name} is stored as {actual.type}, expected {expected.type}"
            )


def _is_numeric_type(dtype: pa.DataType) -> bool:
    return pa.types.is_integer(dtype) or pa.types.is_floating(dtype)
