"""Parse zipped CSV exports. Python only unzips and splits fields; validation and casting are Spark expressions."""

import csv
import io
import itertools
import lzma
import zipfile
import zlib
from collections.abc import Collection, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.scalars import INTEGER_PATTERN, NUMBER_PATTERN
from reelwise.sources.deliveries import UnreadableFileError, unpack_files

RECORDS_PER_BATCH = 5_000
MAX_FIELD_SIZE = 2**31 - 1

_FIELD_KINDS = ("empty", "integer", "decimal", "other")
_PATTERNS = {"bigint": INTEGER_PATTERN, "double": NUMBER_PATTERN}
# Errors raised by the zip, compression, text and CSV layers for corrupt, encrypted or unsupported input.
_ARCHIVE_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    csv.Error,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)


def unpack_archives(archives: DataFrame, content: str) -> DataFrame:
    """Return one row per CSV record, with `record_no`, `header`, `fields` and the other columns of `archives`.

    Record 0 represents the header and has null `fields`. An unreadable archive produces a single row
    with the error in `reason`.
    """
    return unpack_files(
        archives,
        content,
        _read_archive,
        "record_no int, header array<string>, fields array<string>",
    )


def cast_records(
    raw_records: DataFrame, column_types: Mapping[str, str], required: Collection[str]
) -> DataFrame:
    """Map fields to columns by header name, then validate them and cast them to `column_types`.

    `reason` is null for valid records. Rejected records keep their raw `fields`.
    """
    raw_cols = {
        name: F.nullif(
            F.get("fields", F.array_position("header", name).cast("int") - 1), F.lit("")
        )
        for name in column_types
    }
    records = raw_records.filter(~F.col("record_no").eqNullSafe(0)).withColumns(
        raw_cols
    )

    actual = F.array_size("fields")
    expected = F.array_size("header")
    reasons = [
        F.col("reason"),
        F.when(
            actual != expected,
            F.format_string("%d fields, expected %d", actual, expected),
        ),
    ]
    reasons += [F.when(F.isnull(name), f"{name} is missing") for name in required]
    typed_cols = {
        name: F.col(name).try_cast(dtype) for name, dtype in column_types.items()
    }
    for name, dtype in column_types.items():
        if dtype in _PATTERNS:
            is_valid = (
                F.col(name).rlike(_PATTERNS[dtype]) & typed_cols[name].isNotNull()
            )
            reasons.append(
                F.when(F.isnotnull(name) & ~is_valid, f"{name} is not a {dtype}")
            )
    validated = records.withColumns({**typed_cols, "reason": F.coalesce(*reasons)})
    return validated.withColumn(
        "fields", F.when(F.isnotnull("reason"), F.col("fields"))
    ).drop("header")


def infer_types(raw_records: DataFrame) -> DataFrame:
    """Count the empty, integer, decimal and other fields in each CSV column, and infer its type."""
    valid_fields = F.when(
        F.array_size("fields") == F.array_size("header"), F.col("fields")
    ).otherwise(F.array())
    cells = raw_records.select(
        F.inline(F.arrays_zip("header", valid_fields)).alias("column_name", "field")
    )
    field = F.col("field")
    kind = (
        F.when(field == "", "empty")
        .when(field.rlike(INTEGER_PATTERN), "integer")
        .when(field.rlike(NUMBER_PATTERN), "decimal")
        .when(field.isNotNull(), "other")
    )
    count_exprs = (
        F.count_if(F.col("kind") == name).alias(f"n_{name}") for name in _FIELD_KINDS
    )
    counts = (
        cells.withColumn("kind", kind)
        .groupBy("column_name")
        .agg(F.count("kind").alias("n_fields"), *count_exprs)
    )
    is_string = (F.col("n_other") > 0) | (F.col("n_empty") == F.col("n_fields"))
    inferred_type = (
        F.when(is_string, "string")
        .when(F.col("n_decimal") > 0, "double")
        .otherwise("bigint")
    )
    return counts.withColumn("inferred_type", inferred_type)


def _read_archive(content: bytes) -> Iterator[list[pa.Array]]:
    csv.field_size_limit(MAX_FIELD_SIZE)
    list_type = pa.list_(pa.string())
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            members = [member for member in archive.infolist() if not member.is_dir()]
            if len(members) != 1:
                raise UnreadableFileError(
                    f"{len(members)} files in the archive, expected 1"
                )
            with io.TextIOWrapper(
                archive.open(members[0]), encoding="utf-8-sig", newline=""
            ) as csv_file:
                records = filter(None, csv.reader(csv_file))
                header = pa.scalar(next(records, None), list_type)
                if not header.is_valid:
                    raise UnreadableFileError("no header")
                indexed_records = enumerate(itertools.chain([None], records))
                for batch in itertools.batched(indexed_records, RECORDS_PER_BATCH):
                    indices, fields = zip(*batch)
                    yield [
                        pa.array(indices, pa.int32()),
                        pa.repeat(header, len(batch)),
                        pa.array(fields, list_type),
                    ]
    except _ARCHIVE_READ_ERRORS as error:
        raise UnreadableFileError(f"unreadable archive: {error}") from error
