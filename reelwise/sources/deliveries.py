"""Parse ingested files on the executors without letting a corrupt file fail the job."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelwise.sources.schemas import TABLE_SCHEMAS
from reelwise.sources.tables import has_table, read_table

ROWS_PER_BATCH = 5_000
MAX_HELD_BYTES = 64 * 2**20

# Parses a file's bytes and yields its records in batches, with one Arrow array per column.
FileReader = Callable[[bytes], Iterator[list[pa.Array]]]


class UnreadableFileError(Exception):
    """Raised when a file cannot be parsed. The message is recorded as the quarantine reason."""


def read_ingest_files(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Return one row per ingested file, from the table `name` if it exists, or else the raw files in subfolder `name`.

    For raw files, the ID is a hash of the file name and the export timestamp is the modification time.
    """
    columns = list(TABLE_SCHEMAS[name])
    if has_table(spark, folder, name):
        return read_table(spark, folder, name).dropDuplicates(columns[:1])
    files = spark.read.format("binaryFile").load(f"{folder}/{name}")
    file_name = F.col("_metadata.file_name")
    exported_at = F.col("modificationTime").cast("timestamp_ntz")
    return files.select(F.xxhash64(file_name), file_name, exported_at, "content").toDF(
        *columns
    )


def unpack_files(
    files: DataFrame, content_col: str, reader: FileReader, schema: str
) -> DataFrame:
    """Parse `content_col` into one row per record, using a `reader` that yields batches matching `schema`.

    The other columns of `files` are repeated on every record. Parsing is all-or-nothing per file:
    an unreadable file produces a single row with the error in `reason`.
    """
    metadata_schema = files.drop(content_col).schema
    record_schema = StructType.fromDDL(schema)
    output_schema = StructType([*metadata_schema, *record_schema]).add(
        "reason", "string"
    )
    arrow_output = to_arrow_schema(output_schema)
    arrow_record = to_arrow_schema(record_schema)
    metadata_cols = metadata_schema.names

    def parse_file(data: bytes | None) -> tuple[Iterable[list[pa.Array]], str | None]:
        try:
            if not data:
                raise UnreadableFileError("no content")
            return _read_validated_batches(reader, data), None
        except UnreadableFileError as error:
            return [[pa.nulls(1, field.type) for field in arrow_record]], str(error)

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, data in enumerate(batch[content_col]):
                parsed_batches, reason = parse_file(data.as_py())
                for columns in parsed_batches:
                    n_rows = len(columns[0])
                    metadata = [
                        pa.repeat(batch[name][row_idx], n_rows)
                        for name in metadata_cols
                    ]
                    reasons = pa.repeat(pa.scalar(reason, pa.string()), n_rows)
                    yield pa.record_batch(
                        [*metadata, *columns, reasons], schema=arrow_output
                    )

    return files.mapInArrow(
        lambda batches: _coalesce_batches(unpack_batches(batches)), output_schema
    )


def _read_validated_batches(
    reader: FileReader, data: bytes
) -> Iterable[list[pa.Array]]:
    """Return a file's batches after checking that it parses in full. A file too large to buffer is read twice."""
    buffered, total_bytes = [], 0
    for columns in reader(data):
        total_bytes += sum(column.nbytes for column in columns)
        if total_bytes <= MAX_HELD_BYTES:
            buffered.append(columns)
    return buffered if total_bytes <= MAX_HELD_BYTES else reader(data)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge small batches, since most files have few records and each batch sent to the JVM has a fixed overhead."""
    buffered, n_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        n_rows += batch.num_rows
        if n_rows >= ROWS_PER_BATCH:
            yield pa.concat_batches(buffered)
            buffered, n_rows = [], 0
    if n_rows:
        yield pa.concat_batches(buffered)
